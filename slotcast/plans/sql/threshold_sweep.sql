-- Twenty thresholds for each logged model, with the best marked.
-- uses: logged_cases
WITH tried AS (
    SELECT modelname, grid_index::INT AS grid_index, grid_index / 20 AS threshold,
           count(*) FILTER (probability >= grid_index / 20 AND actual = 1) AS tp,
           count(*) FILTER (probability >= grid_index / 20 AND actual = 0) AS fp,
           count(*) FILTER (probability < grid_index / 20 AND actual = 0) AS tn,
           count(*) FILTER (probability < grid_index / 20 AND actual = 1) AS fn
    FROM (SELECT *, unnest(range(20)) AS grid_index FROM logged_cases)
    GROUP BY ALL
)
SELECT *, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (tp * (tn + fp) + tn * (tp + fn)) / nullif(2 * (tp + fn) * (tn + fp), 0) AS hard_label_auc,
       (row_number() OVER (PARTITION BY modelname ORDER BY f1 DESC, threshold) = 1)::INT AS best_f1,
       (hard_label_auc IS NOT NULL
        AND row_number() OVER (PARTITION BY modelname ORDER BY hard_label_auc DESC, threshold) = 1
       )::INT AS best_auc
FROM tried
