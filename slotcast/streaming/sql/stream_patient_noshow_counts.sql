-- Each patient's history once all rows have arrived.
-- uses: bookings
SELECT patientid, count(*) AS bookings, sum(noshow)::BIGINT AS noshow_count,
       if(noshow_count > 2, '>2', noshow_count::VARCHAR) AS previous_noshow,
       max(appointmentdate) FILTER (noshow = 1) AS last_noshow_date
FROM bookings
WHERE patientid IS NOT NULL
GROUP BY patientid
