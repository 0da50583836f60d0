-- The outcomes and fill flags that each correction of the reports would change.
-- uses: slot_outcome_report, slot_availability_report, eligible_rows
WITH offered AS (
    SELECT *,
           appointmentcreateddatetime AS created,
           max(recency) OVER slot AS newest,
           max(appointmentcreateddatetime) OVER slot AS last_created,
           max(appointmentcreateddatetime)
               FILTER (appointmentcreateddatetime::DATE < appointmentdate) OVER slot AS last_before,
           appointmentstatus = '4 - Charge Entered' AS charged,
           if(appointmentdate > DATE '2022-06-17', appointmentstatus, NULL) AS recent_status
    FROM eligible_rows
    JOIN (SELECT appointmentdate, schedulingname, appointmentstarttime, filled_before, filled_after
          FROM slot_availability_report)
        USING (appointmentdate, schedulingname, appointmentstarttime)
    WHERE type_known = 1 AND coalesce(frozenyn, 'N') = 'N'
    WINDOW slot AS (PARTITION BY appointmentdate, schedulingname, appointmentstarttime)
), compared (correction, appointmentid, old_value, new_value) AS (
    SELECT DISTINCT 'reason_first', appointmentid, appointment_status_cat, 'No Call, No Show'
    FROM slot_outcome_report
    WHERE upper(appointmentcancelreason) IN ('PATIENT NO SHOW', 'NO SHOW NO CALL')
    UNION ALL
    SELECT 'checked_in', appointmentid, filled_after::VARCHAR,
           if(charged OR recent_status IN ('3 - Checked Out', '2 - Checked In'), '1', '0')
    FROM offered WHERE recency = newest
    UNION ALL
    SELECT 'tied_before', appointmentid, filled_before::VARCHAR,
           if(appointmentscheduleddatetime IS NULL, '0', '1')
    FROM offered WHERE created = last_before
    UNION ALL
    SELECT 'tied_after', appointmentid, filled_after::VARCHAR,
           if(charged OR recent_status IN ('3 - Checked Out', '3 - Checked In'), '1', '0')
    FROM offered WHERE created = last_created
)
SELECT correction, appointmentid, appointmentdate, schedulingname, appointmentstarttime,
       old_value, new_value
FROM compared
JOIN eligible_rows USING (appointmentid)
WHERE old_value <> new_value
