-- Each logged model's actual and predicted no-shows on days with a no-show.
-- uses: logged_cases
SELECT modelname, appointmentdate, sum(actual)::BIGINT AS total_noshows,
       nullif(sum(prediction), 0)::BIGINT AS number_predicted
FROM logged_cases
WHERE appointmentdate BETWEEN DATE '2022-01-01' AND DATE '2022-06-17'
GROUP BY ALL
HAVING total_noshows > 0
