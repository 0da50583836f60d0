-- The model's input.
-- uses: past_slots
SELECT appointmentid, appointmentdate, dayofweek, month, time_category, specialty, age_category,
       sex, language, ethnicity, race, maritalstatus, smsoptin, previous_noshow,
       date_diff_category, slot_noshow
FROM past_slots
WHERE in_cohort
