-- Each provider-day's capacity by half day.
-- uses: slot_availability_report
SELECT appointmentdate, schedulingname, specialty, departmentname,
       count(schedulingname) AS total_slots,
       sum(filled_before)::BIGINT AS pre_booked,
       sum(filled_dayof)::BIGINT AS scheduled_sameday,
       sum(filled_after)::BIGINT AS attended,
       sum(am)::BIGINT AS total_am, sum(pm)::BIGINT AS total_pm,
       count(*) FILTER (am = 1 AND filled_before IS DISTINCT FROM 1) AS unfilled_am,
       count(*) FILTER (pm = 1 AND filled_before IS DISTINCT FROM 1) AS unfilled_pm,
       any_value(first_open) AS first_open,
       pre_booked / nullif(total_slots, 0) AS percent_scheduledahead,
       attended / nullif(total_slots, 0) AS percent_attended,
       scheduled_sameday / nullif(total_slots - pre_booked, 0) AS same_day_fill_rate
FROM slot_availability_report
GROUP BY appointmentdate, schedulingname, specialty, departmentname
