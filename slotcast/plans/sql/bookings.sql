-- Appointments that ended charged or cancelled, with the no-show label and the lead time.
SELECT *,
       if(appointmentstatus = 'x - Cancelled'
          AND coalesce(appointmentcancelleddatetime::DATE > appointmentdate,
                       upper(appointmentcancelreason) IN ('PATIENT NO SHOW', 'NO SHOW NO CALL')),
          1, 0) AS noshow,
       appointmentdate - appointmentcreateddatetime::DATE AS lead_days,
       date_trunc('month', appointmentdate)::DATE AS month_start
FROM appointment
WHERE appointmentstatus IN ('4 - Charge Entered', 'x - Cancelled')
