-- One row of features per past working slot.
-- uses: past_slots
SELECT appointmentid, patientid, year, dayofyear, dayofmonth, dayofweek, month,
       appointmentstarttime_hour, specialty, age, sex, language, race, ethnicity, patient_zip,
       department_longitude, department_latitude, maritalstatus, smsoptin, noshow_count,
       appointmentcreateddatetime, appointmentdate, appointmentstatus, appointment_status_cat,
       date_diff, date_diff_category, age_category, age_after75, age_before75
FROM past_slots
