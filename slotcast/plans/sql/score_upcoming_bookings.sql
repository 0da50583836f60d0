-- Upcoming bookings, scored and ranked per provider-day.
-- uses: upcoming_bookings, stored_model_scores
SELECT appointmentid, appointmentdate, schedulingname, patientid, previous_noshow, probability,
       prediction,
       (row_number() OVER (PARTITION BY schedulingname, appointmentdate
                           ORDER BY round(probability, 9) DESC, appointmentid))::INT AS call_rank
FROM upcoming_bookings
JOIN stored_model_scores USING (appointmentid)
WHERE input = 'upcoming' AND modelname = 'resampled'
