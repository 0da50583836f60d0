-- The model's rows as indicator positions.
-- uses: model_rows
WITH cells AS (
    FROM model_rows
    UNPIVOT (level FOR feature
             IN (COLUMNS(* EXCLUDE (appointmentid, appointmentdate, slot_noshow, split))))
), levels AS (
    SELECT feature, level,
           (row_number() OVER (ORDER BY list_position(
               ['month', 'specialty', 'sex', 'dayofweek', 'date_diff_category', 'age_category',
                'language', 'ethnicity', 'race', 'maritalstatus', 'smsoptin', 'previous_noshow',
                'time_category'], feature), level) - 1)::INT AS position
    FROM cells
    WHERE split = 'train'
    GROUP BY feature, level
)
SELECT appointmentid, split, (SELECT count(*) FROM levels)::INT AS vector_size,
       coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), [])
           AS active_positions,
       (13 - count(position))::INT AS unseen_levels
FROM cells
LEFT JOIN levels USING (feature, level)
GROUP BY appointmentid, split
