-- Each specialty's no-show rate in five-year age bands.
-- uses: bookings
WITH aged AS (
    SELECT specialty, noshow, (ceil((year(appointmentdate) - year(dob)) / 5) * 5)::INT AS edge
    FROM bookings
    LEFT JOIN patient USING (patientid)
    LEFT JOIN provider ON providerid = schedulingproviderid
)
SELECT specialty, if(edge BETWEEN 5 AND 105, format('({},{}]', edge - 5, edge), NULL) AS age_band,
       count(*) AS bookings, sum(noshow)::BIGINT AS noshows, avg(noshow) AS noshow_rate
FROM aged
GROUP BY ALL
