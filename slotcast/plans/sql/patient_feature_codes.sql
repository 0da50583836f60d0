-- Every patient's demographics as the model's categories.
SELECT patientid, sex,
       if(p.language = 'English', 'ENGLISH', 'Other') AS language,
       CASE cdcracecode
           WHEN '1002-5' THEN 'American Indian or Alaska Native'
           WHEN '2028-9' THEN 'Asian'
           WHEN '2054-5' THEN 'Black or African American'
           WHEN '2076-8' THEN 'Native Hawaiian or Other Pacific Islander'
           WHEN '2106-3' THEN 'White'
           ELSE if(cdcracecode IS NULL AND p.race = 'Patient Declined', p.race, 'Other')
       END AS race,
       CASE p.ethnicity
           WHEN 'Not Hispanic or Latino' THEN 'Non-Hispanic or Latin American'
           WHEN 'Patient Declined' THEN p.ethnicity
           ELSE 'Hispanic or Latin American'
       END AS ethnicity,
       if(p.maritalstatus IN ('DIVORCED', 'SEPARATED', 'SINGLE', 'WIDOWED'), 'Single',
          if(p.maritalstatus IN ('MARRIED', 'PARTNER'), 'PARTNER', 'OTHER')) AS maritalstatus,
       if(smsoptindate IS NULL, 'N', 'Y') AS smsoptin,
       zip AS patient_zip
FROM patient p
