-- Each logged model's calibration factor and the error of its forecast after the cutoff.
-- uses: logged_cases, daily_actual_vs_predicted
WITH days AS (
    SELECT modelname, appointmentdate, total_noshows AS a, coalesce(number_predicted, 0) AS p
    FROM daily_actual_vs_predicted
), factors AS (
    SELECT modelname, avg(p / a) AS calibration_factor FROM days
    WHERE appointmentdate BETWEEN DATE '2022-01-15' AND DATE '2022-05-14'
    GROUP BY modelname
)
SELECT modelname, calibration_factor, count(a) AS forecast_days,
       avg(abs(p / nullif(calibration_factor, 0) - a)) AS mean_abs_error,
       avg(abs(100 * p / nullif(calibration_factor, 0) / a - 100)) AS mean_abs_pct_error
FROM (SELECT DISTINCT modelname FROM logged_cases)
LEFT JOIN factors USING (modelname)
LEFT JOIN (FROM days WHERE appointmentdate >= DATE '2022-05-15') USING (modelname)
GROUP BY modelname, calibration_factor
