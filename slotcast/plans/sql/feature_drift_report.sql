-- Each month's model input, with history counted inside the month, against the training year.
-- uses: noshow_dataset, past_slots
WITH recounted AS (
    SELECT appointmentid, date_trunc('month', appointmentdate)::DATE AS month_start,
           count(patientid) FILTER (appointment_status_cat = 'No Call, No Show')
               OVER (PARTITION BY patientid, date_trunc('month', appointmentdate)) AS n
    FROM past_slots
    WHERE appointmentdate >= DATE '2022-01-01'
), inputs AS (
    SELECT month_start, d.* EXCLUDE (appointmentid, appointmentdate, slot_noshow)
           REPLACE (coalesce(if(n > 2, '>2', n::VARCHAR), previous_noshow) AS previous_noshow)
    FROM noshow_dataset d
    LEFT JOIN recounted USING (appointmentid)
    WHERE appointmentdate >= DATE '2021-01-01'
), shares AS (
    SELECT month_start, feature, level, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start, feature) AS share
    FROM inputs UNPIVOT INCLUDE NULLS (level FOR feature IN (COLUMNS(* EXCLUDE month_start)))
    GROUP BY month_start, feature, level
), paired AS (
    SELECT m.month_start, feature, level,
           coalesce(sum(n) FILTER (s.month_start IS NOT NULL), 0) AS n,
           coalesce(sum(share) FILTER (s.month_start IS NOT NULL), 0) AS a,
           coalesce(sum(share) FILTER (s.month_start IS NULL), 0) AS b
    FROM (SELECT DISTINCT month_start FROM shares WHERE month_start IS NOT NULL) m
    JOIN shares s ON coalesce(s.month_start, m.month_start) = m.month_start
    GROUP BY m.month_start, feature, level
)
SELECT month_start, feature, sum(n)::BIGINT AS served_rows,
       sum(if(level IS NULL, n, 0))::BIGINT AS null_rows,
       sum(if(level IS NOT NULL AND b = 0, n, 0))::BIGINT AS unseen_rows,
       sum(abs(a - b)) / 2 AS total_variation,
       sum(CASE WHEN a * b > 0 THEN (a - b) * ln(a / b) ELSE 0 END) AS stability_index
FROM paired
GROUP BY month_start, feature
HAVING sum(b) > 0
