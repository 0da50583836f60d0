-- Each provider's average visit level per month, beside the specialty's.
-- uses: claim_visit_codes
WITH pairs AS (
    SELECT p.providerid, date_trunc('month', a.appointmentdate)::DATE AS month_start, p.specialty,
           a.appointmentid, try_cast(right(c.procedurecodedescription, 1) AS INT) AS level,
           avg(level) OVER (PARTITION BY p.specialty, month_start) AS peer_level
    FROM appointment a
    JOIN provider p ON p.providerid = a.schedulingproviderid
    JOIN claim_visit_codes c USING (claimid)
    WHERE starts_with(a.appointmentstatus, '4') AND a.appointmentdate IS NOT NULL
      AND regexp_matches(upper(c.procedurecodedescription), 'LEVEL [1-5]$')
)
SELECT providerid, month_start, specialty, count(DISTINCT appointmentid) AS visits,
       count(*) AS coded_pairs, avg(level) AS avg_level, min(peer_level) AS specialty_avg_level
FROM pairs
GROUP BY ALL
