-- Every appointment's outcome and labels.
SELECT appointmentid,
       (appointmentdate - appointmentcancelleddatetime::DATE)::INT AS timetocancel,
       CASE WHEN timetocancel = 0 AND appointmentcancelreason IS NOT NULL
                THEN 'Same Day Cancellation'
            WHEN timetocancel > 0 THEN 'Cancelled Before Scheduled Appointment'
            WHEN timetocancel < 0
              OR upper(appointmentcancelreason) IN ('PATIENT NO SHOW', 'NO SHOW NO CALL')
                THEN 'No Call, No Show'
            WHEN appointmentstatus = '4 - Charge Entered' THEN 'Attended'
            ELSE 'Open Slot'
       END AS appointment_status_cat,
       if(appointmentstatus = 'x - Cancelled' AND appointment_status_cat = 'No Call, No Show', 1, 0)
           AS slot_noshow,
       if(appointmentstatus IN ('o - Open Slot', 'f - Filled', '2 - Checked In', '3 - Checked Out',
                                'x - Cancelled'), 1, 0) AS slot_open
FROM appointment
