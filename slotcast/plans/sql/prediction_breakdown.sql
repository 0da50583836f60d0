-- Each logged score beside its predictions and the outcome.
-- uses: logged_cases
SELECT modelname, appointmentid, appointmentdate, probability, prediction,
       (probability > 0.5)::INT AS default_prediction, actual
FROM logged_cases
