-- Each readable start time as a time of day.
SELECT DISTINCT appointmentstarttime,
       try_strptime(upper(appointmentstarttime), '%I:%M %p')::TIME AS clock
FROM appointment
WHERE regexp_full_match(appointmentstarttime, '(0?[1-9]|1[012]):[0-5][0-9] [AaPp][Mm]')
