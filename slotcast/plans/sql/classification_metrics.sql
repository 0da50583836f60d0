-- Each logged model's measures at its tuned and the default threshold.
-- uses: prediction_breakdown
WITH decided AS (
    SELECT modelname, actual, unnest(['tuned', 'default']) AS decision,
           unnest([prediction, default_prediction]) AS said
    FROM prediction_breakdown
)
SELECT modelname, decision,
       count(*) FILTER (said = 1 AND actual = 1) AS tp,
       count(*) FILTER (said = 1 AND actual = 0) AS fp,
       count(*) FILTER (said = 0 AND actual = 0) AS tn,
       count(*) FILTER (said = 0 AND actual = 1) AS fn,
       (tp + tn) / count(*) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_label_auc
FROM decided
GROUP BY modelname, decision
