-- Each claim's distinct office-visit codes.
SELECT DISTINCT line.claimid, code.*
FROM claim_transaction line
JOIN procedurecode code ON code.procedurecode = line.procedurecode
WHERE line.claimid IS NOT NULL AND starts_with(upper(code.procedurecodedescription), 'OFFICE/OUT')
