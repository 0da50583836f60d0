-- Every stored model's score for the rows of the data set, the extract and the upcoming bookings.
-- uses: noshow_dataset, noshow_extract_for_dates, upcoming_bookings
WITH inputs AS (
    SELECT 'dataset' AS input, * FROM noshow_dataset
    UNION ALL BY NAME SELECT 'extract' AS input, * FROM noshow_extract_for_dates
    UNION ALL BY NAME SELECT 'upcoming' AS input, * FROM upcoming_bookings
), cells AS (
    SELECT input, appointmentid, feature, featurelevel
    FROM inputs
    UNPIVOT (featurelevel FOR feature
             IN (month, specialty, sex, dayofweek, date_diff_category, age_category, language,
                 ethnicity, race, maritalstatus, smsoptin, previous_noshow, time_category))
), intercepts AS (
    SELECT modelname, coefficient AS intercept FROM model_weight
    WHERE feature = 'intercept' AND featurelevel = '1'
)
SELECT input, appointmentid, modelname,
       1 / (1 + exp(-sum(coefficient) - coalesce(min(intercept), 0))) AS probability,
       if(modelname = 'weighted', 0.2, 0.3)::DOUBLE AS threshold,
       (probability >= threshold)::INT AS prediction
FROM cells
JOIN model_weight USING (feature, featurelevel)
LEFT JOIN intercepts USING (modelname)
GROUP BY input, appointmentid, modelname
HAVING count(*) = 13
