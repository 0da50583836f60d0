-- Each logged model's share of correct predictions per day.
-- uses: logged_cases
SELECT modelname, appointmentdate, count(*) AS cases,
       count(*) FILTER (prediction = actual) AS correct,
       avg((prediction = actual)::INT) AS correct_perc
FROM logged_cases
WHERE appointmentdate BETWEEN DATE '2022-01-01' AND DATE '2022-06-17'
GROUP BY ALL
