-- Trusted, timed laps under green flags, away from the pits.
SELECT *, lap_time_ms::DOUBLE / 1000 AS lap_time_s
FROM timing_laps
WHERE lap_time_ms IS NOT NULL AND is_accurate AND track_status = '1'
  AND pit_in_time_ms IS NULL AND pit_out_time_ms IS NULL
