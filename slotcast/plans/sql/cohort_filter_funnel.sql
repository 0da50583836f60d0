-- The rows left after each rule on the way to the model's input.
-- uses: eligible_appointments, appointment_outcomes, appointment_time_features, past_slots
WITH checks AS (
    SELECT o.slot_noshow,
           [true,
            regexp_matches(upper(d.departmentname), '^(ACME CARE|ACX)'),
            p.entitytype = 'Person' AND NOT contains(upper(p.schedulingname), 'TEST'),
            e.appointmentid IS NOT NULL,
            e.type_known = 1,
            coalesce(a.frozenyn, 'N') = 'N',
            a.appointmentdate BETWEEN DATE '2019-01-01' AND DATE '2022-06-30'
                AND isodow(a.appointmentdate) <= 5 AND f.appointmentstarttime_hour BETWEEN 7 AND 16,
            e.departmentname NOT IN ('Remote', 'Shared'),
            s.appointmentid IS NOT NULL,
            s.in_cohort,
            s.sex || s.age_category || s.date_diff_category IS NOT NULL] AS passes
    FROM appointment a
    JOIN appointment_outcomes o ON o.appointmentid = a.appointmentid
    JOIN appointment_time_features f ON f.appointmentid = a.appointmentid
    LEFT JOIN department d ON d.departmentid = a.departmentid
    LEFT JOIN provider p ON p.providerid = a.schedulingproviderid
    LEFT JOIN eligible_appointments e ON e.appointmentid = a.appointmentid
    LEFT JOIN past_slots s ON s.appointmentid = a.appointmentid
), stages AS (
    SELECT unnest(range(1, 12))::INT AS position,
           unnest(['all', 'department', 'provider', 'patient', 'type', 'unfrozen', 'calendar',
                   'site', 'resolved', 'cohort', 'complete']) AS stage
), failures AS (
    SELECT slot_noshow,
           coalesce(list_position([coalesce(ok, false) FOR ok IN passes], false), 12) AS fails_at
    FROM checks
)
SELECT position, stage, count(fails_at) AS rows_left,
       coalesce(lag(rows_left) OVER (ORDER BY position) - rows_left, 0) AS rows_removed,
       count(*) FILTER (slot_noshow = 1) AS noshows_left
FROM stages
LEFT JOIN failures ON fails_at > position
GROUP BY position, stage
