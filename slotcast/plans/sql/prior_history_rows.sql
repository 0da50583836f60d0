-- The model's rows, counting only the no-shows dated before each.
-- uses: model_rows, past_slots
WITH recounted AS (
    SELECT appointmentid,
           count(patientid) FILTER (appointment_status_cat = 'No Call, No Show')
               OVER (PARTITION BY patientid ORDER BY appointmentdate
                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n
    FROM past_slots
)
SELECT model_rows.* REPLACE (if(n > 2, '>2', n::VARCHAR) AS previous_noshow)
FROM model_rows
JOIN recounted USING (appointmentid)
