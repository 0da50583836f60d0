-- Each completed visit with each visit code of its claim.
-- uses: claim_visit_codes
SELECT appointmentid, procedurecode, claimid, appointmentdate, procedurecodedescription
FROM appointment
JOIN claim_visit_codes USING (claimid)
WHERE starts_with(appointmentstatus, '4')
