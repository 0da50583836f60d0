-- The appointments once the feed is applied.
-- uses: last_changes
SELECT *, NULL::BIGINT AS changeid
FROM appointment
WHERE appointmentid NOT IN (SELECT appointmentid FROM last_changes)
UNION ALL BY NAME
SELECT * EXCLUDE (changeddatetime, deletedyn) FROM last_changes WHERE deletedyn IS DISTINCT FROM 'Y'
