-- The rows created last in each slot, before its day and overall.
-- uses: slot_rows
WITH candidates AS (
    SELECT 'before_day' AS snapshot, * FROM slot_rows
    WHERE appointmentcreateddatetime::DATE < appointmentdate
    UNION ALL
    SELECT 'final', * FROM slot_rows WHERE appointmentcreateddatetime IS NOT NULL
)
SELECT snapshot, appointmentid, appointmentdate, schedulingname, appointmentstarttime,
       appointmentstatus, count(*) OVER latest_first AS tied_rows
FROM candidates
WINDOW latest_first AS (PARTITION BY snapshot, appointmentdate, schedulingname, appointmentstarttime
                        ORDER BY appointmentcreateddatetime DESC)
QUALIFY rank() OVER latest_first = 1
