-- Each changed appointment's last change and number of changes.
-- uses: last_changes
SELECT appointmentid, changeid, changeddatetime, if(deletedyn = 'Y', 1, 0) AS deleted,
       appointmentdate, appointmentstarttime, appointmentstatus, patientid,
       (SELECT count(DISTINCT changeid) FROM appointment_feed f
        WHERE f.appointmentid = c.appointmentid) AS change_count
FROM last_changes c
