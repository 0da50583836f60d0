-- The model cohort's no-show rate at every level of fourteen dimensions.
-- uses: past_slots
WITH segments AS (
    FROM (SELECT slot_noshow, appointmentdate, dayofweek, month,
                 appointmentstarttime_hour::VARCHAR AS appointmentstarttime_hour, specialty, sex,
                 language, ethnicity, race, maritalstatus, smsoptin, previous_noshow,
                 date_diff_category, age_category, date_diff::VARCHAR AS date_diff
          FROM past_slots WHERE in_cohort)
    UNPIVOT INCLUDE NULLS (segment FOR dimension
                           IN (COLUMNS(* EXCLUDE (slot_noshow, appointmentdate))))
), rates AS (
    SELECT dimension, segment, count(*) AS slots, sum(slot_noshow)::BIGINT AS noshows,
           noshows / slots AS noshow_rate, min(month(appointmentdate)) AS month_number
    FROM segments
    WHERE (dimension <> 'age_category' OR year(appointmentdate) = 2021)
      AND (dimension <> 'date_diff' OR try_cast(segment AS INT) BETWEEN 0 AND 364)
    GROUP BY dimension, segment
)
SELECT * EXCLUDE (month_number),
       (row_number() OVER (
           PARTITION BY dimension
           ORDER BY CASE WHEN dimension = 'month' THEN month_number
                         WHEN dimension IN ('appointmentstarttime_hour', 'date_diff')
                             THEN try_cast(segment AS INT)
                         ELSE noshow_rate END,
                    segment NULLS LAST))::INT AS position
FROM rates
