-- Each logged model's precision-recall curve.
-- uses: roc_curve, logged_cases
SELECT modelname, threshold, tp + fp AS flagged, tp / (tp + fp) AS "precision", tpr AS recall,
       no_skill
FROM roc_curve
JOIN (SELECT modelname, avg(actual) AS no_skill FROM logged_cases GROUP BY ALL) USING (modelname)
