-- How often a cancelled slot was later used.
-- uses: slot_rows
WITH cancellations AS (
    SELECT departmentid, appointmentdate - appointmentcancelleddatetime::DATE AS days,
           EXISTS (SELECT 1 FROM slot_rows newer
                   WHERE newer.appointmentdate = c.appointmentdate
                     AND newer.schedulingname = c.schedulingname
                     AND newer.appointmentstarttime = c.appointmentstarttime
                     AND newer.slot_idx < c.slot_idx
                     AND newer.appointmentstatus = '4 - Charge Entered') AS was_refilled
    FROM slot_rows c
    WHERE appointmentstatus = 'x - Cancelled' AND appointmentdate < DATE '2022-07-01'
)
SELECT departmentid,
       CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'after'
            WHEN days <= 1 THEN days::VARCHAR WHEN days <= 7 THEN '2-7'
            WHEN days <= 30 THEN '8-30' ELSE '>30' END AS notice,
       count(*) AS cancellations, count(*) FILTER (was_refilled) AS refilled,
       avg(was_refilled::INT) AS refill_rate
FROM cancellations
GROUP BY ALL
