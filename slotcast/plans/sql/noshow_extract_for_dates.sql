-- Last month's model input, with history counted inside that month.
-- uses: noshow_dataset, past_slots
WITH recounted AS (
    SELECT appointmentid,
           count(patientid) FILTER (appointment_status_cat = 'No Call, No Show')
               OVER (PARTITION BY patientid) AS n
    FROM past_slots
    WHERE appointmentdate >= DATE '2022-06-01'
)
SELECT noshow_dataset.* REPLACE (if(n > 2, '>2', n::VARCHAR) AS previous_noshow)
FROM noshow_dataset
JOIN recounted USING (appointmentid)
