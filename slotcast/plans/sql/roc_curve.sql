-- Each logged model's ROC curve.
-- uses: logged_cases
SELECT DISTINCT modelname, probability AS threshold,
       (sum(actual) OVER from_top)::BIGINT AS tp, (sum(1 - actual) OVER from_top)::BIGINT AS fp,
       tp / nullif(sum(actual) OVER (PARTITION BY modelname), 0) AS tpr,
       fp / nullif(sum(1 - actual) OVER (PARTITION BY modelname), 0) AS fpr
FROM logged_cases
WINDOW from_top AS (PARTITION BY modelname ORDER BY probability DESC)
