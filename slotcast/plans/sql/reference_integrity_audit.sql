-- Null and dangling values of every column that points into another table.
WITH links(position, value, is_found) AS (
    SELECT 1, appointmenttypeid::VARCHAR,
           appointmenttypeid IN (SELECT appointmenttypeid FROM appointmenttype) FROM appointment
    UNION ALL SELECT 2, departmentid::VARCHAR,
           departmentid IN (SELECT departmentid FROM department) FROM appointment
    UNION ALL SELECT 3, schedulingproviderid::VARCHAR,
           schedulingproviderid IN (SELECT providerid FROM provider) FROM appointment
    UNION ALL SELECT 4, patientid::VARCHAR,
           patientid IN (SELECT patientid FROM patient) FROM appointment
    UNION ALL SELECT 5, parentappointmentid::VARCHAR,
           parentappointmentid IN (SELECT appointmentid FROM appointment) FROM appointment
    UNION ALL SELECT 6, claimid::VARCHAR,
           claimid IN (SELECT claimid FROM claim_transaction) FROM appointment
    UNION ALL SELECT 7, claimid::VARCHAR,
           claimid IN (SELECT claimid FROM appointment) FROM claim_transaction
    UNION ALL SELECT 8, procedurecode,
           procedurecode IN (SELECT c.procedurecode FROM procedurecode c) FROM claim_transaction
    UNION ALL SELECT 9, regexp_extract(zip, '^[^-]*'),
           regexp_extract(zip, '^[^-]*') IN (SELECT zipcode FROM zip_centroid) FROM patient
), names(position, relation) AS (
    VALUES (1, 'appointment.appointmenttypeid'), (2, 'appointment.departmentid'),
           (3, 'appointment.schedulingproviderid'), (4, 'appointment.patientid'),
           (5, 'appointment.parentappointmentid'), (6, 'appointment.claimid'),
           (7, 'claim_transaction.claimid'), (8, 'claim_transaction.procedurecode'),
           (9, 'patient.zip')
)
SELECT relation, count(links.position) AS total_rows, total_rows - count(value) AS null_rows,
       count(value) FILTER (is_found IS NOT true) AS orphan_rows,
       count(DISTINCT value) FILTER (is_found IS NOT true) AS orphan_values
FROM names
LEFT JOIN links ON links.position = names.position
GROUP BY relation
