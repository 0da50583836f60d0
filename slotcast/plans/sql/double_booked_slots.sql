-- Slots with several completed visits.
-- uses: slot_rows
SELECT appointmentdate, schedulingname, appointmentstarttime, count(*) AS completed_rows,
       count(DISTINCT patientid) AS patients, count(DISTINCT claimid) AS claims,
       count(DISTINCT departmentid) AS departments
FROM slot_rows
WHERE starts_with(appointmentstatus, '4')
GROUP BY ALL
HAVING count(*) >= 2
