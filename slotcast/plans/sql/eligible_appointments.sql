-- Appointments at the clinic's own sites, with a real provider and no invalid patient.
SELECT a.appointmentid, a.appointmentdate, a.appointmentstarttime, a.appointmentstatus,
       a.frozenyn, pt.patientid, p.schedulingname,
       p.providerlastname || ', ' || p.providerfirstname AS physician_name,
       p.specialty,
       CASE WHEN d.departmentname LIKE 'Acme Care %'
                THEN replace(d.departmentname, 'Acme Care - ', '')
            WHEN contains(d.departmentname, 'COVID') THEN 'COVID Clinic'
            WHEN d.departmentname = 'Acme Care-Hilltown' THEN 'Hilltown'
            WHEN contains(d.departmentname, 'SATELLITE') THEN 'Satellite'
       END AS departmentname,
       d.departmentname AS raw_departmentname,
       (t.appointmenttypeid IS NOT NULL)::INT AS type_known
FROM appointment a
JOIN department d ON d.departmentid = a.departmentid
JOIN provider p ON p.providerid = a.schedulingproviderid
LEFT JOIN appointmenttype t ON t.appointmenttypeid = a.appointmenttypeid
LEFT JOIN patient pt ON pt.patientid = a.patientid
WHERE regexp_matches(upper(d.departmentname), '^(ACME CARE|ACX)')
  AND p.entitytype = 'Person'
  AND NOT contains(upper(p.schedulingname), 'TEST')
  AND coalesce(pt.patientstatus, 'a') NOT IN ('d', 'i')
  AND coalesce(pt.testpatientyn, 'N') = 'N'
