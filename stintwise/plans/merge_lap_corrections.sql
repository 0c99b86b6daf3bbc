-- The laps after all corrections.
-- uses: deciding_corrections
SELECT row_id, NULL::BIGINT AS correction_id, * EXCLUDE (row_id, lap_end_at, received_at)
FROM timing_laps ANTI JOIN deciding_corrections USING (series_id, year, round, driver, lap_number)
UNION ALL BY NAME
SELECT * EXCLUDE (change_kind, reason, issued_at) FROM deciding_corrections WHERE change_kind = 'upsert'
