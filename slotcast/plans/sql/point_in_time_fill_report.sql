-- Each calendar as it stood at the midnight before its day, and what became of its bookings.
-- uses: upsert_appointment_feed
WITH versions AS (
    SELECT * FROM appointment UNION ALL BY NAME SELECT DISTINCT * FROM appointment_feed
), standing AS (
    SELECT v.*, schedulingname
    FROM versions v
    JOIN provider ON providerid = schedulingproviderid
    WHERE appointmentdate BETWEEN DATE '2022-07-02' AND DATE '2022-08-15'
      AND deletedyn IS DISTINCT FROM 'Y' AND coalesce(frozenyn, 'N') = 'N'
      AND schedulingname IS NOT NULL AND appointmentstarttime IS NOT NULL
      AND changeid IS NOT DISTINCT FROM (
          SELECT last(f.changeid ORDER BY f.changeddatetime, f.changeid)
          FROM appointment_feed f
          WHERE f.appointmentid = v.appointmentid AND f.changeddatetime < v.appointmentdate)
    QUALIFY row_number() OVER (
        PARTITION BY appointmentdate, schedulingname, appointmentstarttime
        ORDER BY appointmentcreateddatetime DESC NULLS LAST, appointmentid DESC) = 1
), followed AS (
    SELECT s.schedulingname, s.appointmentdate, s.appointmentstatus,
           CASE WHEN s.appointmentstatus IS DISTINCT FROM 'f - Filled' THEN NULL
                WHEN e.appointmentid IS NULL THEN 'deleted'
                WHEN e.appointmentdate IS DISTINCT FROM s.appointmentdate
                  OR e.appointmentstarttime IS DISTINCT FROM s.appointmentstarttime
                  OR e.schedulingproviderid IS DISTINCT FROM s.schedulingproviderid THEN 'moved'
                WHEN e.appointmentstatus = '4 - Charge Entered' THEN 'attended'
                WHEN e.appointmentstatus IS DISTINCT FROM 'x - Cancelled' THEN 'pending'
                WHEN coalesce(e.appointmentcancelleddatetime::DATE > e.appointmentdate,
                              upper(e.appointmentcancelreason)
                                  IN ('PATIENT NO SHOW', 'NO SHOW NO CALL')) THEN 'noshows'
                ELSE 'cancelled'
           END AS fate
    FROM standing s
    LEFT JOIN upsert_appointment_feed e ON e.appointmentid = s.appointmentid
)
SELECT schedulingname, appointmentdate, count(*) AS total_slots,
       count(*) FILTER (appointmentstatus = 'o - Open Slot') AS open_slots,
       count(fate) AS pre_booked,
       count(*) FILTER (fate = 'deleted') AS deleted,
       count(*) FILTER (fate = 'moved') AS moved,
       count(*) FILTER (fate = 'attended') AS attended,
       count(*) FILTER (fate = 'noshows') AS noshows,
       count(*) FILTER (fate = 'cancelled') AS cancelled,
       count(*) FILTER (fate = 'pending') AS pending
FROM followed
GROUP BY schedulingname, appointmentdate
