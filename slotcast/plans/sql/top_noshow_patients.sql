-- Each department's ten patients with the most no-shows.
-- uses: bookings
WITH totals AS (
    SELECT departmentid, patientid, count(*) AS bookings, sum(noshow)::BIGINT AS noshows,
           avg(noshow) AS noshow_rate, max(appointmentdate) FILTER (noshow = 1) AS last_noshow_date
    FROM bookings
    WHERE departmentid IS NOT NULL AND patientid IS NOT NULL
    GROUP BY ALL
)
SELECT departmentid,
       (row_number() OVER (PARTITION BY departmentid
                           ORDER BY noshows DESC, bookings, patientid))::INT AS position,
       * EXCLUDE (departmentid)
FROM totals
WHERE noshows > 0
QUALIFY position <= 10
