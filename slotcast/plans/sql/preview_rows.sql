-- The five earliest appointments.
SELECT (row_number() OVER (ORDER BY appointmentdate NULLS LAST, appointmentid))::INT AS position, *
FROM appointment
QUALIFY position <= 5
