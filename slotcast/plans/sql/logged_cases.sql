-- Each valid logged score of a finished booking, with its outcome.
-- uses: bookings
SELECT modelname, appointmentid, appointmentdate, month_start, departmentid, patientid, probability,
       (probability >= if(modelname = 'legacy_weighted', 0.2, 0.3)::DOUBLE)::INT AS prediction,
       noshow AS actual
FROM (SELECT DISTINCT * FROM risk_score
      WHERE NOT isnan(probability) AND probability BETWEEN 0 AND 1)
JOIN bookings USING (appointmentid)
