-- Queues of three or more cars on each lap.
WITH latest AS (
    SELECT * FROM timing_laps
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL AND position IS NOT NULL AND time_ms IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY series_id, year, round, driver, lap_number)
), placed AS (
    SELECT *, row_number() OVER race_order AS place,
           coalesce(time_ms - lag(time_ms) OVER race_order > 2000, true) AS leads
    FROM latest WINDOW race_order AS (PARTITION BY series_id, year, round, lap_number ORDER BY position, row_id)
), queued AS (
    SELECT *, sum(leads::INT) OVER (PARTITION BY series_id, year, round, lap_number ORDER BY place) AS train FROM placed
)
SELECT series_id, year, round, lap_number, arg_min(driver, place) AS lead_driver, min(position) AS lead_position,
       count(*) AS cars_n, list(driver ORDER BY place) AS drivers, max(time_ms) - min(time_ms) AS span_ms
FROM queued
GROUP BY series_id, year, round, lap_number, train
HAVING count(*) >= 3
