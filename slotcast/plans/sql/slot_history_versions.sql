-- Each slot's rows with the status that followed them.
-- uses: slot_rows
SELECT appointmentid,
       strftime(appointmentdate, '%Y-%m-%d') || schedulingname || appointmentstarttime AS slot_id,
       slot_idx::INT AS slot_idx, appointmentstatus,
       if(slot_idx = 1, appointmentstatus, newer_status) AS next_status
FROM slot_rows
