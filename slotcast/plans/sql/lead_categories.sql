-- The model's lead-time bins, with both ends included.
SELECT *
FROM (VALUES (1, '0-3', -9999999, 3), (2, '4-130', 4, 130), (3, '131-649', 131, 649),
             (4, '>649', 650, 9999999))
    AS bins(position, date_diff_category, shortest, longest)
