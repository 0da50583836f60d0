-- Last month's activity by specialty, which runs when an analyst gives no query.
SELECT specialty, count(*) AS appointments, count(DISTINCT patientid) AS patients,
       count(*) FILTER (appointmentstatus = '4 - Charge Entered') AS attended,
       count(*) FILTER (appointmentstatus = 'x - Cancelled') AS cancelled
FROM appointment
LEFT JOIN provider ON providerid = schedulingproviderid
WHERE strftime(appointmentdate, '%Y-%m') = '2022-06'
GROUP BY specialty
