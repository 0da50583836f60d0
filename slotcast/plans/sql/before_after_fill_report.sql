-- Slots filled before and after each provider's day, in long form.
-- uses: slot_fill_by_status
SELECT schedulingname, appointmentdate,
       unnest(['filled_before', 'filled_after']) AS variable,
       unnest([sum(filled_before), sum(filled_after)])::BIGINT AS value
FROM slot_fill_by_status
WHERE appointmentdate BETWEEN DATE '2019-01-01' AND DATE '2022-07-01'
GROUP BY schedulingname, appointmentdate
