-- Stint numbers from pit times.
WITH laps AS (
    SELECT series_id, year, round, driver, lap_number,
           count(pit_in_time_ms) > 0 AS enters, count(pit_out_time_ms) > 0 AS leaves
    FROM timing_laps WHERE driver IS NOT NULL AND lap_number IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT *, row_number() OVER by_lap = 1 OR leaves OR lag(enters) OVER by_lap AS opens
    FROM laps WINDOW by_lap AS (PARTITION BY series_id, year, round, driver ORDER BY lap_number)
), numbered AS (
    SELECT *,
           sum(opens::INT) OVER (PARTITION BY series_id, year, round, driver ORDER BY lap_number)::INT AS derived_stint
    FROM starts
)
SELECT row_id, series_id, year, round, driver, lap_number, stint, derived_stint, stint = derived_stint AS agrees
FROM timing_laps JOIN numbered USING (series_id, year, round, driver, lap_number)
