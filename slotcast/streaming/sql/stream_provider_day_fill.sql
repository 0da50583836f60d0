-- Each provider-day's fill figures once all rows have arrived.
-- uses: slot_rows
WITH slots AS (
    SELECT schedulingname, appointmentdate,
           first(appointmentscheduleddatetime ORDER BY slot_idx)
               FILTER (appointmentcreateddatetime::DATE < appointmentdate) AS scheduled_ahead,
           bool_or(appointmentscheduleddatetime::DATE = appointmentdate) AS on_the_day,
           first(appointmentstatus ORDER BY slot_idx) AS final_status
    FROM slot_rows
    WHERE coalesce(frozenyn, 'N') = 'N'
    GROUP BY schedulingname, appointmentdate, appointmentstarttime
)
SELECT schedulingname, appointmentdate, count(*) AS total_slots,
       count(scheduled_ahead) AS pre_booked, count(*) FILTER (on_the_day) AS scheduled_sameday,
       count(*) FILTER (final_status = '4 - Charge Entered') AS attended
FROM slots
GROUP BY ALL
