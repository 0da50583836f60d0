-- Each slot's winning row.
-- uses: slot_rows
WITH slots AS (
    SELECT appointmentdate, schedulingname, appointmentstarttime, count(*) AS n,
           if(list(coalesce(appointmentstatus, '') ORDER BY slot_idx)[1:2]
                  = ['o - Open Slot', 'x - Cancelled'], 2, 1) AS slot_idx
    FROM slot_rows
    GROUP BY appointmentdate, schedulingname, appointmentstarttime
)
SELECT appointmentdate, schedulingname, appointmentstarttime, appointmentid, appointmentstatus,
       patientid, slot_idx::INT AS slot_idx, n AS slot_rows
FROM slots
JOIN slot_rows USING (appointmentdate, schedulingname, appointmentstarttime, slot_idx)
