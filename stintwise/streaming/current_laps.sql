-- The latest delivery of each lap.
SELECT series_id, year, round, driver, lap_number, row_id, lap_time_ms, time_ms, position,
       count(*) OVER lap AS deliveries_n, min(received_at) OVER lap AS first_received_at
FROM timing_laps
WHERE driver IS NOT NULL AND lap_number IS NOT NULL
WINDOW lap AS (PARTITION BY series_id, year, round, driver, lap_number)
QUALIFY row_number() OVER (lap ORDER BY received_at DESC, row_id DESC) = 1
