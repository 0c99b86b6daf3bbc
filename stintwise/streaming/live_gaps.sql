-- Gaps between rows in neighbouring positions.
SELECT f.row_id, a.row_id AS ahead_row_id, series_id, year, round, lap_number, f.driver, a.driver AS ahead_driver,
       f.position, f.time_ms - a.time_ms AS gap_ms, f.time_ms - a.time_ms > 2000 AS is_clean_air
FROM timing_laps f JOIN timing_laps a USING (series_id, year, round, lap_number)
WHERE a.position = f.position - 1 AND f.time_ms IS NOT NULL AND a.time_ms IS NOT NULL
  AND abs(epoch_us(f.lap_end_at) - epoch_us(a.lap_end_at)) <= 600000000
