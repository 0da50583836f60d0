-- Eligible appointments with their timestamps. A higher recency means a newer row.
-- uses: eligible_appointments
SELECT e.*, a.departmentid, a.appointmentcreateddatetime, a.appointmentscheduleddatetime,
       a.appointmentcancelleddatetime,
       row_number() OVER (ORDER BY a.appointmentcreateddatetime NULLS FIRST, appointmentid)
           AS recency
FROM eligible_appointments e
JOIN appointment a USING (appointmentid)
