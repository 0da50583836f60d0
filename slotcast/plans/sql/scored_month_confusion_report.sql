-- The served model's confusion report for last month.
-- uses: noshow_extract_for_dates, stored_model_scores
WITH cells AS (
    SELECT count(*) FILTER (prediction = 1 AND slot_noshow = 1) AS tp,
           count(*) FILTER (prediction = 1 AND slot_noshow = 0) AS fp,
           count(*) FILTER (prediction = 0 AND slot_noshow = 0) AS tn,
           count(*) FILTER (prediction = 0 AND slot_noshow = 1) AS fn,
           nullif(count(*), 0) AS n,
           ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance
    FROM noshow_extract_for_dates
    JOIN stored_model_scores USING (appointmentid)
    WHERE input = 'extract' AND modelname = 'resampled'
)
SELECT tp, fp, tn, fn, (tp + tn) / n AS accuracy,
       (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
       greatest(tp + fn, tn + fp) / n AS no_information_rate,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS pos_pred_value, tn / nullif(tn + fn, 0) AS neg_pred_value,
       (tp + fn) / n AS prevalence, tp / n AS detection_rate, (tp + fp) / n AS detection_prevalence,
       (sensitivity + specificity) / 2 AS balanced_accuracy
FROM cells
