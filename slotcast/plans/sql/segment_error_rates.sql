-- Each logged model's flag rate and errors by patient attribute.
-- uses: logged_cases
WITH segments AS (
    FROM (SELECT modelname, prediction, actual, sex, cdcracecode, ethnicity, language,
                 avg(prediction) OVER (PARTITION BY modelname) AS overall_rate
          FROM logged_cases LEFT JOIN patient USING (patientid))
    UNPIVOT INCLUDE NULLS (segment FOR dimension IN (sex, cdcracecode, ethnicity, language))
)
SELECT modelname, dimension, segment, count(*) AS cases, sum(actual)::BIGINT AS noshows,
       sum(prediction)::BIGINT AS flagged, avg(prediction) AS flag_rate,
       avg(prediction) FILTER (actual = 1) AS recall,
       avg(prediction) FILTER (actual = 0) AS false_positive_rate,
       flag_rate / nullif(min(overall_rate), 0) AS flag_rate_ratio
FROM segments
GROUP BY modelname, dimension, segment
