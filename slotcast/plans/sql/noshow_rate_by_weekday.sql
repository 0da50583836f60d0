-- The model cohort's no-show rate on each weekday.
-- uses: noshow_dataset
SELECT isodow(appointmentdate)::INT AS position, dayofweek, count(*) AS slots,
       sum(slot_noshow)::BIGINT AS noshows, avg(slot_noshow) AS noshow_rate
FROM noshow_dataset
GROUP BY ALL
