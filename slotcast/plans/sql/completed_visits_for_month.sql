-- The outcome report's completed visits of the month before last.
-- uses: slot_outcome_report
SELECT appointmentid, appointmentdate, appointmentstarttime, schedulingname, physician_name,
       departmentname, patientid, appointmenttypename, duration, ampmflag, appointment_status_cat,
       claimid, procedurecode, procedurecodedescription, procedurecodegroup
FROM slot_outcome_report
WHERE appointmentdate BETWEEN DATE '2022-05-01' AND DATE '2022-05-31' AND keep = '1'
