-- No-shows that were recorded on the day, per department and month.
-- uses: bookings
SELECT departmentid, month_start, count(*) AS bookings, sum(noshow)::BIGINT AS noshows,
       count(*) FILTER (appointmentstatus = 'x - Cancelled'
                        AND appointmentcancelleddatetime::DATE = appointmentdate
                        AND upper(appointmentcancelreason)
                            IN ('PATIENT NO SHOW', 'NO SHOW NO CALL')) AS same_day_noshows,
       noshows / count(*) AS noshow_rate,
       (noshows + same_day_noshows) / count(*) AS corrected_rate
FROM bookings
WHERE appointmentdate IS NOT NULL
GROUP BY departmentid, month_start
