-- The winning row of each past or future slot in working time, with all features but history.
-- uses: eligible_rows, appointment_outcomes, appointment_time_features, patient_feature_codes
WITH working AS (
    SELECT *
    FROM eligible_rows
    JOIN appointment_time_features USING (appointmentid)
    WHERE type_known = 1 AND coalesce(frozenyn, 'N') = 'N'
      AND year >= 2019 AND dayofweek NOT IN ('Sat', 'Sun')
      AND time_military >= '07:00:00' AND time_military < '17:00:00'
      AND departmentname NOT IN ('Remote', 'Shared')
), histories AS (
    SELECT list(appointmentid ORDER BY recency DESC) AS ids,
           list(coalesce(appointmentstatus, '') ORDER BY recency DESC) AS statuses
    FROM working
    GROUP BY appointmentdate, schedulingname, appointmentstarttime
), winners AS (
    SELECT ids[if(statuses[1:2] = ['o - Open Slot', 'x - Cancelled'], 2, 1)] AS appointmentid
    FROM histories
)
SELECT w.*, o.appointment_status_cat, o.slot_noshow, o.slot_open,
       d.longitude AS department_longitude, d.latitude AS department_latitude,
       c.sex, coalesce(c.language, 'Other') AS language, coalesce(c.race, 'Other') AS race,
       coalesce(c.ethnicity, 'Hispanic or Latin American') AS ethnicity,
       coalesce(c.maritalstatus, 'OTHER') AS maritalstatus,
       coalesce(c.smsoptin, 'N') AS smsoptin, c.patient_zip,
       'Middle of day' AS time_category
FROM winners
JOIN working w USING (appointmentid)
JOIN appointment_outcomes o USING (appointmentid)
JOIN department d USING (departmentid)
LEFT JOIN patient_feature_codes c USING (patientid)
