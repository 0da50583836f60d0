-- Each model's scores over sliding seven-day spans.
WITH spans AS (
    SELECT modelname, scoreddatetime::DATE - unnest(range(7))::INT AS span_start,
           if(NOT isnan(probability) AND probability BETWEEN 0 AND 1, probability, NULL) AS valid
    FROM (SELECT DISTINCT * FROM risk_score)
)
SELECT modelname, span_start, count(*) AS scores, count(*) - count(valid) AS bad_scores,
       count(*) FILTER (valid >= if(modelname = 'legacy_weighted', 0.2, 0.3)::DOUBLE) AS flagged,
       avg(valid) AS mean_probability, flagged / nullif(count(valid), 0) AS flag_rate
FROM spans
GROUP BY modelname, span_start
