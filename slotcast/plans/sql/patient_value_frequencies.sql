-- How often each stored patient value occurs in bookings.
-- uses: bookings
WITH stacked AS (
    FROM (SELECT patient.* FROM bookings JOIN patient USING (patientid))
    UNPIVOT (column_value FOR column_name
             IN (sex, language, ethnicity, cdcracecode, race, maritalstatus, donotcallyn))
)
SELECT column_name, column_value, count(*) AS bookings, count(DISTINCT patientid) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM stacked
GROUP BY column_name, column_value
