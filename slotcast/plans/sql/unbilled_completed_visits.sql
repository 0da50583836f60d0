-- Visits past the time for charge entry that have no office-visit code.
-- uses: claim_visit_codes
WITH claims AS (SELECT claimid, count(*) AS n FROM claim_transaction GROUP BY claimid)
SELECT appointmentid, schedulingproviderid, appointmentdate, a.claimid,
       coalesce(n, 0) AS billing_lines,
       CASE WHEN NOT starts_with(appointmentstatus, '4') THEN 'not_charged'
            WHEN a.claimid IS NULL THEN 'no_claim'
            WHEN billing_lines = 0 THEN 'no_lines'
            ELSE 'no_visit_code' END AS gap_kind,
       (DATE '2022-07-01' - appointmentdate)::INT AS days_waiting
FROM appointment a
LEFT JOIN claims ON claims.claimid = a.claimid
WHERE appointmentdate <= DATE '2022-06-17' AND regexp_matches(appointmentstatus, '^[234]')
  AND NOT EXISTS (SELECT 1 FROM claim_visit_codes c WHERE c.claimid = a.claimid)
