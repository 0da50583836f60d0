-- Booking and attendance per provider-day over the last three complete years.
-- uses: slot_fill_by_status
SELECT appointmentdate, schedulingname, specialty, departmentname,
       count(filled_after) AS total_slots,
       sum(filled_before)::BIGINT AS pre_booked,
       sum(filled_dayof)::BIGINT AS scheduled_sameday,
       sum(filled_after)::BIGINT AS attended,
       pre_booked / total_slots AS percent_scheduledahead,
       avg(filled_after) AS percent_attended
FROM slot_fill_by_status
WHERE year(appointmentdate) BETWEEN 2019 AND 2021
GROUP BY appointmentdate, schedulingname, specialty, departmentname
