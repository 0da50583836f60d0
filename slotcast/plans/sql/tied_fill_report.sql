-- Fill totals over every combination of a slot's tied rows and same-day bookings.
-- uses: eligible_rows
WITH timed AS (
    SELECT *, (appointmentdate, schedulingname, appointmentstarttime) AS slot,
           appointmentcreateddatetime AS created,
           if(appointmentstatus = '4 - Charge Entered', 1, 0) AS used
    FROM eligible_rows
    WHERE type_known = 1 AND year(appointmentdate) BETWEEN 2019 AND 2021
      AND appointmentstarttime IS NOT NULL AND appointmentcreateddatetime IS NOT NULL
), on_eve AS (
    SELECT slot,
           if(appointmentstatus = 'x - Cancelled'
              AND appointmentcancelleddatetime::DATE >= appointmentdate, 1, used) AS booked
    FROM timed
    WHERE created::DATE < appointmentdate
    QUALIFY created = max(created) OVER (PARTITION BY slot)
), on_day AS (
    SELECT slot, used AS booked_on_day FROM timed WHERE used = 1 AND created::DATE = appointmentdate
)
SELECT appointmentdate, schedulingname, specialty, departmentname, count(*) AS total_slots,
       sum(booked)::BIGINT AS pre_booked, sum(booked_on_day)::BIGINT AS scheduled_sameday,
       sum(used)::BIGINT AS attended
FROM (FROM timed QUALIFY created = max(created) OVER (PARTITION BY slot))
LEFT JOIN on_eve USING (slot)
LEFT JOIN on_day USING (slot)
GROUP BY ALL
