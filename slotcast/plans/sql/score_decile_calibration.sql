-- Predicted against actual rates in tenths of each logged model's ranking.
-- uses: logged_cases
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY modelname ORDER BY probability DESC, appointmentid) AS r,
           (10 * (r - 1) // count(*) OVER (PARTITION BY modelname) + 1)::INT AS decile
    FROM logged_cases
)
SELECT modelname, decile, count(*) AS cases, sum(actual)::BIGINT AS noshows,
       avg(probability) AS mean_probability, avg(actual) AS noshow_rate,
       sum(noshows) OVER (PARTITION BY modelname ORDER BY decile)
           / nullif(sum(noshows) OVER (PARTITION BY modelname), 0) AS captured_share
FROM ranked
GROUP BY modelname, decile
