-- The patient's no-shows at every appointment.
-- uses: bookings
WITH missed AS (
    SELECT patientid, appointmentdate, count(*) AS n FROM bookings WHERE noshow = 1 GROUP BY ALL
)
SELECT a.appointmentid, a.patientid, coalesce(sum(n), 0)::BIGINT AS all_noshows,
       coalesce(sum(n) FILTER (m.appointmentdate < a.appointmentdate), 0)::BIGINT AS prior_noshows,
       if(prior_noshows > 2, '>2', prior_noshows::VARCHAR) AS previous_noshow,
       CASE WHEN prior_noshows > 10 THEN 'Aton' WHEN prior_noshows > 4 THEN 'Alot'
            WHEN prior_noshows > 0 THEN 'Some' ELSE 'None' END AS history_band
FROM appointment a
LEFT JOIN missed m ON m.patientid = a.patientid
GROUP BY a.appointmentid, a.patientid
