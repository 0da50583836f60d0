-- What happened in every slot, once per billed visit code.
-- uses: eligible_rows, appointment_outcomes, appointment_time_features, claim_visit_codes
WITH dated AS (
    SELECT *, if(starts_with(appointmentstatus, '4'), '1', NULL) AS keep
    FROM eligible_rows
    WHERE appointmentdate BETWEEN DATE '2020-01-01' AND DATE '2022-07-01'
), histories AS (
    SELECT list(appointmentid ORDER BY recency DESC) AS ids,
           list(coalesce(appointmentstatus, '') ORDER BY recency DESC) AS statuses
    FROM dated
    WHERE keep IS NULL AND appointmentstarttime IS NOT NULL
    GROUP BY appointmentdate, schedulingname, appointmentstarttime
), winners AS (
    SELECT ids[if(statuses[1:2] = ['o - Open Slot', 'x - Cancelled'], 2, 1)] FROM histories
)
SELECT a.claimid, a.appointmentdate, a.appointmentstarttime, a.parentappointmentid,
       a.appointmentid, a.appointmentstatus, t.duration, a.appointmentcreateddatetime,
       coalesce(e.departmentname, e.raw_departmentname) AS departmentname,
       e.patientid, pt.enterpriseid, f.age, pt.sex, pt.zip[1:5] AS zip,
       e.schedulingname, e.physician_name, e.specialty, p.providertypecategory, p.providertype,
       t.appointmenttypename, t.appointmenttypeclass,
       a.appointmentcancelleddatetime AS aptcancelleddate, o.timetocancel,
       a.appointmentcancelreason, a.frozenyn, a.appointmentfrozenreason, e.keep,
       f.time_military AS appointmentstarttime_military, f.appointmentstarttime_hour,
       if(f.time_military < '14:00:00', 'AM', 'PM') AS ampmflag,
       replace(o.appointment_status_cat, 'Open Slot', 'Unfilled Slot') AS appointment_status_cat,
       c.procedurecode, c.procedurecodedescription, c.procedurecodegroup
FROM dated e
JOIN appointment a ON a.appointmentid = e.appointmentid
JOIN appointment_outcomes o ON o.appointmentid = e.appointmentid
JOIN appointment_time_features f ON f.appointmentid = e.appointmentid
JOIN provider p ON p.providerid = a.schedulingproviderid
LEFT JOIN appointmenttype t ON t.appointmenttypeid = a.appointmenttypeid
LEFT JOIN patient pt ON pt.patientid = a.patientid
LEFT JOIN claim_visit_codes c ON c.claimid = a.claimid
WHERE e.keep = '1' OR e.appointmentid IN (FROM winners)
