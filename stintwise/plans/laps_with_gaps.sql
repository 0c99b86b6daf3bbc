-- Every lap with the row ahead of it in race order, and whether it is valid.
-- uses: conform_timing_laps
WITH laps AS (
    SELECT l.*, lap_number IS NOT NULL AND NOT list_contains(coalesce(absent_columns, []), 'position') AS has_order
    FROM conform_timing_laps l LEFT JOIN lap_exports USING (series_id, year, round)
)
SELECT *,
       if(has_order, lag(row_id) OVER race_order, NULL) AS ahead_row_id,
       if(has_order, lag(driver) OVER race_order, NULL) AS ahead_driver,
       if(has_order, time_s - lag(time_s) OVER race_order, NULL) AS gap_ahead_s,
       coalesce(lap_time_s IS NOT NULL AND is_accurate AND track_status = '1'
                AND pit_in_time_s IS NULL AND pit_out_time_s IS NULL, false) AS is_valid,
       has_stint AND (driver IS NULL OR stint IS NULL OR lap_number IS NULL) AS lacks_key
FROM laps
WINDOW race_order AS (PARTITION BY series_id, year, round, lap_number ORDER BY position NULLS LAST, row_id)
