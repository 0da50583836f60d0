-- The served model's score for each internal-medicine booking in the feed.
-- uses: patient_feature_codes, appointment_outcomes, age_categories, lead_categories
WITH missed AS (
    SELECT patientid, count(*) AS n
    FROM appointment JOIN appointment_outcomes USING (appointmentid)
    WHERE appointment_status_cat = 'No Call, No Show'
    GROUP BY patientid
), inputs AS (
    SELECT DISTINCT changeid, appointmentid, specialty,
           strftime(appointmentdate, '%b') AS month, strftime(appointmentdate, '%a') AS dayofweek,
           age_category, date_diff_category, codes.* EXCLUDE (patientid, patient_zip),
           'Middle of day' AS time_category,
           if(n > 2, '>2', coalesce(n, 0)::VARCHAR) AS previous_noshow
    FROM appointment_feed
    JOIN provider ON providerid = schedulingproviderid
    JOIN patient USING (patientid)
    JOIN patient_feature_codes codes USING (patientid)
    JOIN age_categories ON year(appointmentdate) - year(dob) BETWEEN youngest AND oldest
    JOIN lead_categories
      ON appointmentdate - appointmentcreateddatetime::DATE BETWEEN shortest AND longest
    LEFT JOIN missed USING (patientid)
    WHERE appointmentstatus = 'f - Filled' AND deletedyn IS DISTINCT FROM 'Y'
      AND specialty = 'Internal Medicine'
), served AS (
    SELECT * FROM model_weight WHERE modelname = 'resampled'
), sums AS (
    SELECT changeid,
           sum(coefficient) + (SELECT coalesce(min(coefficient), 0) FROM served
                               WHERE feature = 'intercept' AND featurelevel = '1') AS log_odds
    FROM (FROM inputs
          UNPIVOT (featurelevel FOR feature IN (COLUMNS(* EXCLUDE (changeid, appointmentid)))))
    JOIN served USING (feature, featurelevel)
    GROUP BY changeid
    HAVING count(*) = 13
)
SELECT changeid, appointmentid, previous_noshow, 1 / (1 + exp(-log_odds)) AS probability,
       (probability >= 0.3::DOUBLE)::INT AS prediction
FROM inputs
JOIN sums USING (changeid)
