-- Internal-medicine bookings from the run date on, with the patient's past no-shows.
-- uses: working_slots, past_slots
SELECT w.*, coalesce(h.previous_noshow, '0') AS previous_noshow
FROM working_slots w
LEFT JOIN (SELECT DISTINCT patientid, previous_noshow FROM past_slots) h USING (patientid)
WHERE appointmentdate >= DATE '2022-07-01' AND appointmentstatus = 'f - Filled'
  AND specialty = 'Internal Medicine'
