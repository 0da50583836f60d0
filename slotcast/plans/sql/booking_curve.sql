-- Slots on offer and booked at several horizons, per month.
-- uses: slot_rows
WITH horizons AS (
    SELECT *, (appointmentdate - days_ahead)::TIMESTAMP AS cutoff
    FROM (SELECT *, unnest([0, 1, 7, 14, 30, 90]) AS days_ahead FROM slot_rows)
    WHERE appointmentdate < DATE '2022-07-01'
), slots AS (
    SELECT appointmentdate, schedulingname, appointmentstarttime, days_ahead,
           bool_or(appointmentcreateddatetime < cutoff) AS offered,
           bool_or(appointmentcreateddatetime < cutoff AND appointmentscheduleddatetime < cutoff
                   AND coalesce(appointmentcancelleddatetime >= cutoff, true)) AS booked
    FROM horizons
    GROUP BY ALL
)
SELECT date_trunc('month', appointmentdate)::DATE AS month_start, days_ahead,
       count(*) AS total_slots, count(*) FILTER (offered) AS offered_slots,
       count(*) FILTER (booked) AS booked_slots,
       count(*) FILTER (booked) / count(*) AS booked_share
FROM slots
GROUP BY ALL
