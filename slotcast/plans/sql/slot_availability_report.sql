-- Each unfrozen slot's fill flags by scheduling time, with the provider-day's first opening.
-- uses: eligible_rows, clock_times
WITH offered AS (
    SELECT * FROM eligible_rows
    WHERE type_known = 1 AND coalesce(frozenyn, 'N') = 'N' AND appointmentdate >= DATE '2019-01-01'
), slots AS (
    SELECT appointmentstarttime, appointmentdate, schedulingname,
           last((appointmentscheduleddatetime IS NOT NULL)::INT ORDER BY recency)
               FILTER (appointmentcreateddatetime::DATE < appointmentdate) AS filled_before,
           last(if(appointmentstatus = '4 - Charge Entered'
                   OR appointmentdate > DATE '2022-06-17'
                      AND appointmentstatus IN ('3 - Checked Out', '3 - Checked In'), 1, 0)
                ORDER BY recency) AS filled_after,
           max(1) FILTER (appointmentscheduleddatetime::DATE = appointmentdate) AS filled_dayof,
           last(specialty ORDER BY recency) AS specialty,
           last(departmentname ORDER BY recency) AS departmentname
    FROM offered
    WHERE appointmentstarttime IS NOT NULL
    GROUP BY appointmentstarttime, appointmentdate, schedulingname
)
SELECT strftime(appointmentdate, '%Y-%m-%d') || schedulingname || appointmentstarttime AS slot_id,
       slots.*, clock::VARCHAR AS time_military,
       if(clock < TIME '14:00', 1, 0) AS am, if(clock >= TIME '14:00', 1, 0) AS pm,
       min(clock::VARCHAR)
           FILTER (filled_before IS DISTINCT FROM 1 AND specialty || departmentname IS NOT NULL)
           OVER (PARTITION BY appointmentdate, schedulingname, specialty, departmentname)
           AS first_open
FROM slots
LEFT JOIN clock_times USING (appointmentstarttime)
UNION ALL BY NAME
SELECT DISTINCT appointmentdate, 0 AS am, 0 AS pm FROM offered WHERE appointmentstarttime IS NULL
