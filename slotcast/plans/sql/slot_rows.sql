-- The appointments that have a slot, numbered from the slot's newest.
SELECT a.*, p.schedulingname, p.specialty,
       row_number() OVER newest_first AS slot_idx,
       lag(appointmentstatus) OVER newest_first AS newer_status
FROM appointment a
JOIN provider p ON p.providerid = a.schedulingproviderid
WHERE appointmentdate IS NOT NULL AND schedulingname IS NOT NULL
  AND appointmentstarttime IS NOT NULL
WINDOW newest_first AS (PARTITION BY appointmentdate, schedulingname, appointmentstarttime
                        ORDER BY appointmentcreateddatetime DESC NULLS LAST, appointmentid DESC)
