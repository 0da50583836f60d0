-- The served model's calibrated daily forecast.
-- uses: score_noshow_slots
WITH days AS (
    SELECT appointmentdate, sum(slot_noshow)::BIGINT AS total_noshows,
           sum(prediction)::BIGINT AS number_predicted
    FROM score_noshow_slots
    WHERE appointmentdate BETWEEN DATE '2022-01-01' AND DATE '2022-06-17'
    GROUP BY appointmentdate
    HAVING total_noshows > 0
)
SELECT *,
       avg(number_predicted / total_noshows)
           FILTER (appointmentdate BETWEEN DATE '2022-01-15' AND DATE '2022-05-14') OVER ()
           AS calibration_factor,
       if(appointmentdate >= DATE '2022-05-15', number_predicted / nullif(calibration_factor, 0),
          NULL) AS suggested,
       100 * suggested / total_noshows AS percentage
FROM days
