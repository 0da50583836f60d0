-- Every appointment's clock, calendar, age and lead-time features.
-- uses: clock_times, age_categories, lead_categories
WITH measured AS (
    SELECT a.appointmentid, a.appointmentdate AS d, c.clock,
           (year(a.appointmentdate) - year(p.dob))::INT AS age,
           (a.appointmentdate - a.appointmentcreateddatetime::DATE)::INT AS date_diff
    FROM appointment a
    LEFT JOIN patient p USING (patientid)
    LEFT JOIN clock_times c USING (appointmentstarttime)
)
SELECT appointmentid, clock::VARCHAR AS time_military,
       hour(clock)::INT AS appointmentstarttime_hour,
       year(d)::INT AS year, dayofyear(d)::INT AS dayofyear, day(d)::INT AS dayofmonth,
       strftime(d, '%a') AS dayofweek, strftime(d, '%b') AS month,
       age, age_category,
       if(age > 75, age - 75, 0) AS age_after75, if(age < 75, age, 75) AS age_before75,
       date_diff, date_diff_category
FROM measured
LEFT JOIN age_categories ON age BETWEEN youngest AND oldest
LEFT JOIN lead_categories ON date_diff BETWEEN shortest AND longest
