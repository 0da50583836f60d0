-- Each department's daily counts once all changes have arrived.
-- uses: upsert_appointment_feed
SELECT departmentid, appointmentdate, count(*) AS appointments,
       count(*) FILTER (appointmentstatus = 'o - Open Slot') AS open_rows,
       count(*) FILTER (appointmentstatus = '4 - Charge Entered') AS attended,
       count(*) FILTER (appointmentstatus = 'x - Cancelled') AS cancelled,
       count(*) FILTER (
           appointmentstatus = 'x - Cancelled'
           AND coalesce(appointmentcancelleddatetime::DATE > appointmentdate,
                        upper(appointmentcancelreason) IN ('PATIENT NO SHOW', 'NO SHOW NO CALL'))
       ) AS noshows
FROM upsert_appointment_feed
GROUP BY ALL
