-- The model's features ranked by information value over the last complete year.
-- uses: noshow_dataset
WITH levels AS (
    SELECT feature, sum(slot_noshow) AS events, sum(1 - slot_noshow) AS others,
           events / sum(events) OVER (PARTITION BY feature) AS a,
           others / sum(others) OVER (PARTITION BY feature) AS b
    FROM (FROM noshow_dataset WHERE year(appointmentdate) = 2021)
    UNPIVOT INCLUDE NULLS (level FOR feature
                           IN (COLUMNS(* EXCLUDE (appointmentid, appointmentdate, slot_noshow))))
    GROUP BY feature, level
)
SELECT feature, count(*) AS level_count, count(*) FILTER (events * others = 0) AS pure_levels,
       sum(CASE WHEN events * others > 0 THEN (a - b) * ln(a / b) ELSE 0 END) AS information_value,
       (row_number() OVER (ORDER BY round(information_value, 9) DESC, feature))::INT AS position
FROM levels
GROUP BY feature
