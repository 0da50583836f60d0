-- Each department's daily forecast, scaled by its own trailing four months.
-- uses: logged_cases
WITH days AS (
    SELECT modelname, departmentid, appointmentdate, sum(actual)::BIGINT AS total_noshows,
           sum(prediction)::BIGINT AS number_predicted
    FROM logged_cases
    WHERE appointmentdate <= DATE '2022-06-17'
    GROUP BY ALL
), factors AS (
    SELECT d.*, avg(earlier.number_predicted / earlier.total_noshows) AS calibration_factor
    FROM days d
    LEFT JOIN days earlier
      ON earlier.modelname = d.modelname
     AND earlier.departmentid IS NOT DISTINCT FROM d.departmentid
     AND earlier.appointmentdate >= d.appointmentdate - INTERVAL 4 MONTH
     AND earlier.appointmentdate < d.appointmentdate
     AND earlier.total_noshows > 0
    GROUP BY ALL
)
SELECT *, number_predicted / nullif(calibration_factor, 0) AS suggested FROM factors
