-- The working slots as they are stored, with the patient id as the appointment has it.
-- uses: working_slots
SELECT appointmentid, w.appointmentdate, schedulingname, w.appointmentstarttime,
       w.appointmentcreateddatetime, w.appointmentstatus, appointment_status_cat, slot_noshow,
       slot_open, a.patientid, specialty, departmentname, department_longitude, department_latitude
FROM working_slots w
JOIN appointment a USING (appointmentid)
