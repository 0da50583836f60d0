-- Every stored model's results on the last six months.
-- uses: noshow_dataset, stored_model_scores
SELECT modelname, threshold,
       count(*) FILTER (prediction = 1 AND slot_noshow = 1) AS tp,
       count(*) FILTER (prediction = 1 AND slot_noshow = 0) AS fp,
       count(*) FILTER (prediction = 0 AND slot_noshow = 0) AS tn,
       count(*) FILTER (prediction = 0 AND slot_noshow = 1) AS fn,
       (tp + tn) / count(*) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_label_auc
FROM noshow_dataset
JOIN stored_model_scores USING (appointmentid)
WHERE input = 'dataset' AND appointmentdate >= DATE '2022-01-01'
GROUP BY modelname, threshold
