-- The first three openings per specialty and department.
-- uses: slot_rows, clock_times
WITH newest AS (
    SELECT *
    FROM slot_rows
    JOIN clock_times USING (appointmentstarttime)
    WHERE appointmentdate >= DATE '2022-07-01' AND coalesce(frozenyn, 'N') = 'N'
    QUALIFY slot_idx
        = min(slot_idx) OVER (PARTITION BY appointmentdate, schedulingname, appointmentstarttime)
)
SELECT specialty, departmentid,
       (row_number() OVER (PARTITION BY specialty, departmentid
                           ORDER BY appointmentdate, clock, appointmentid))::INT AS position,
       appointmentid, schedulingname, appointmentdate, clock::VARCHAR AS time_military,
       (appointmentdate - DATE '2022-07-01')::INT AS wait_days
FROM newest
WHERE appointmentstatus = 'o - Open Slot'
QUALIFY position <= 3
