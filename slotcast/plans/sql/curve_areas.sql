-- The areas under each logged model's curves, as sums of trapezoids.
-- uses: roc_curve
WITH steps AS (
    SELECT *,
           (fpr - lag(fpr, 1, 0) OVER from_top) * (tpr + lag(tpr, 1, 0) OVER from_top) / 2 AS roc,
           (tpr - lag(tpr, 1, 0) OVER from_top)
               * (tp / (tp + fp) + lag(tp / (tp + fp), 1, 1) OVER from_top) / 2 AS pr
    FROM roc_curve
    WINDOW from_top AS (PARTITION BY modelname ORDER BY threshold DESC)
)
SELECT modelname, max(tp + fp) AS cases, max(tp) AS noshows, sum(roc) AS roc_auc, sum(pr) AS pr_auc
FROM steps
GROUP BY modelname
