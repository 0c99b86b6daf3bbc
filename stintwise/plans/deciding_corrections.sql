-- The usable correction that counts for each lap.
SELECT * FROM lap_corrections
WHERE driver IS NOT NULL AND lap_number IS NOT NULL AND change_kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY series_id, year, round, driver, lap_number ORDER BY issued_at DESC, correction_id DESC
) = 1
