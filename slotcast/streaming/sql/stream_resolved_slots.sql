-- Every slot's winning row once all rows have arrived.
-- uses: resolved_slots
SELECT * EXCLUDE (patientid, slot_idx) FROM resolved_slots
