-- Each visit type's past slots by the status of their winning row.
-- uses: resolved_slots
SELECT t.appointmenttypename, count(*) AS total_slots,
       count(*) FILTER (r.appointmentstatus = 'o - Open Slot') AS open_slots,
       count(*) FILTER (r.appointmentstatus = 'x - Cancelled') AS cancelled_slots,
       count(*) FILTER (r.appointmentstatus = '4 - Charge Entered') AS attended_slots,
       total_slots - open_slots - cancelled_slots - attended_slots AS other_slots,
       open_slots / total_slots AS open_share, cancelled_slots / total_slots AS cancelled_share
FROM resolved_slots r
JOIN appointment a USING (appointmentid)
LEFT JOIN appointmenttype t USING (appointmenttypeid)
WHERE r.appointmentdate < DATE '2022-07-01'
GROUP BY t.appointmenttypename
