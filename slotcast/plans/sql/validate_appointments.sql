-- The rules that each appointment breaks.
-- uses: clock_times
WITH checked AS (
    SELECT appointmentid,
           appointmentdate IS NULL AS missing_date,
           appointmentcreateddatetime IS NULL AS missing_created,
           clock IS NULL AS unreadable_time,
           coalesce(appointmentstatus, '')
               NOT IN ('o - Open Slot', 'f - Filled', '2 - Checked In', '3 - Checked Out',
                       '4 - Charge Entered', 'x - Cancelled') AS unknown_status,
           appointmentstatus = 'x - Cancelled' AND appointmentcancelleddatetime IS NULL
               AS cancelled_without_time,
           appointmentstatus = '4 - Charge Entered' AND appointmentcancelleddatetime IS NOT NULL
               AS charged_but_cancelled,
           appointmentid > min(appointmentid) OVER (
               PARTITION BY appointmenttypeid, departmentid, schedulingproviderid, patientid,
                   claimid, appointmentdate, appointmentstarttime, appointmentstatus,
                   appointmentcreateddatetime, appointmentscheduleddatetime,
                   appointmentcancelleddatetime, appointmentcancelreason, frozenyn,
                   appointmentfrozenreason) AS duplicate_entry
    FROM appointment
    LEFT JOIN clock_times USING (appointmentstarttime)
)
SELECT appointmentid, rule_name
FROM checked UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (appointmentid))))
WHERE is_broken
