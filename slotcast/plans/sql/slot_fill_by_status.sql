-- Each slot's fill flags by status, and one empty row for each date that has untimed rows.
-- uses: eligible_rows
SELECT appointmentdate, schedulingname,
       last(if(appointmentstatus = '4 - Charge Entered'
               OR appointmentstatus = 'x - Cancelled'
                  AND appointmentcancelleddatetime::DATE >= appointmentdate, 1, 0) ORDER BY recency)
           FILTER (appointmentcreateddatetime::DATE < appointmentdate) AS filled_before,
       last(if(appointmentstatus = '4 - Charge Entered', 1, 0) ORDER BY recency) AS filled_after,
       max(1) FILTER (appointmentstatus = '4 - Charge Entered'
                      AND appointmentcreateddatetime::DATE = appointmentdate) AS filled_dayof,
       last(specialty ORDER BY recency) AS specialty,
       last(departmentname ORDER BY recency) AS departmentname
FROM eligible_rows
WHERE type_known = 1 AND appointmentstarttime IS NOT NULL
GROUP BY appointmentdate, schedulingname, appointmentstarttime
UNION ALL BY NAME
SELECT DISTINCT appointmentdate FROM eligible_rows
WHERE type_known = 1 AND appointmentstarttime IS NULL
