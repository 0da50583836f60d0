-- The working slots before the run date, with the patient's no-shows among them.
-- uses: working_slots
SELECT *,
       count(patientid) FILTER (appointment_status_cat = 'No Call, No Show')
           OVER (PARTITION BY patientid) AS noshow_count,
       if(noshow_count > 2, '>2', noshow_count::VARCHAR) AS previous_noshow,
       specialty = 'Internal Medicine'
           AND appointmentstatus IN ('4 - Charge Entered', 'x - Cancelled') AS in_cohort
FROM working_slots
WHERE appointmentdate < DATE '2022-07-01'
