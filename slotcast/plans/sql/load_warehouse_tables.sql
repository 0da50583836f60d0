-- Counts of the seven warehouse tables, with appointment by month.
WITH stored(table_name, load_month, cells) AS (
    SELECT 'appointment', date_trunc('month', appointmentdate)::DATE,
           [unpack(COLUMNS(*)::VARCHAR)] FROM appointment
    UNION ALL SELECT 'appointmenttype', NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM appointmenttype
    UNION ALL SELECT 'department', NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM department
    UNION ALL SELECT 'provider', NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM provider
    UNION ALL SELECT 'patient', NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM patient
    UNION ALL SELECT 'claim_transaction', NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM claim_transaction
    UNION ALL SELECT 'procedurecode', NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM procedurecode
)
SELECT table_name, load_month, count(*) AS row_count, count(DISTINCT cells) AS distinct_rows,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells
FROM stored
GROUP BY ALL
