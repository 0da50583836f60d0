-- Specialties and larger departments ranked by unfilled share.
-- uses: past_slots
WITH segments AS (
    SELECT slot_open, unnest(['specialty', 'departmentname']) AS dimension,
           unnest([specialty, departmentname]) AS segment
    FROM past_slots
)
SELECT dimension, segment, count(*) AS total_slots, sum(slot_open)::BIGINT AS open_slots,
       open_slots / total_slots AS open_percentage,
       (row_number() OVER (PARTITION BY dimension
                           ORDER BY open_percentage, segment NULLS LAST))::INT AS position
FROM segments
GROUP BY dimension, segment
HAVING dimension = 'specialty' OR count(*) > 100
