-- The unfilled share by day, month and hour.
-- uses: past_slots
WITH periods AS (
    SELECT slot_open, unnest(['day', 'month', 'hour']) AS grain,
           unnest([strftime(appointmentdate, '%Y-%m-%d'), strftime(appointmentdate, '%Y-%m'),
                   printf('%02d', appointmentstarttime_hour)]) AS period
    FROM past_slots
)
SELECT grain, period, count(*) AS total_slots, sum(slot_open)::BIGINT AS open_slots,
       avg(slot_open) AS open_percentage
FROM periods
GROUP BY ALL
