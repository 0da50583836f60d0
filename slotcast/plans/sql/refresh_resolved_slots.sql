-- The slots whose winner the feed changes.
-- uses: resolved_slots, upsert_appointment_feed
WITH histories AS (
    SELECT appointmentdate, schedulingname, appointmentstarttime,
           list({'id': appointmentid, 'status': appointmentstatus}
                ORDER BY appointmentcreateddatetime DESC NULLS LAST, appointmentid DESC) AS h
    FROM upsert_appointment_feed
    JOIN provider ON providerid = schedulingproviderid
    WHERE appointmentdate IS NOT NULL AND schedulingname || appointmentstarttime IS NOT NULL
    GROUP BY ALL
), refreshed AS (
    SELECT *, h[if(h[1].status = 'o - Open Slot' AND h[2].status = 'x - Cancelled', 2, 1)] AS winner
    FROM histories
)
SELECT appointmentdate, schedulingname, appointmentstarttime,
       CASE WHEN appointmentid IS NULL THEN 'added' WHEN winner.id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       appointmentid AS old_appointmentid, appointmentstatus AS old_status,
       winner.id AS new_appointmentid, winner.status AS new_status
FROM resolved_slots
FULL JOIN refreshed USING (appointmentdate, schedulingname, appointmentstarttime)
WHERE appointmentid IS DISTINCT FROM winner.id OR appointmentstatus IS DISTINCT FROM winner.status
