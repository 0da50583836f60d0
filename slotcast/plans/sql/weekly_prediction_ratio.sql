-- Predicted over actual no-shows per logged model and ISO week.
-- uses: daily_actual_vs_predicted
WITH weeks AS (
    SELECT modelname, strftime(appointmentdate, '%V') AS week_num,
           sum(total_noshows)::BIGINT AS total_noshows,
           if(bool_or(number_predicted IS NULL), NULL, sum(number_predicted))::BIGINT
               AS number_predicted
    FROM daily_actual_vs_predicted
    GROUP BY ALL
)
SELECT *, number_predicted / total_noshows AS ratio FROM weeks
