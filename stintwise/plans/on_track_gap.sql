-- The gap to the nearest earlier crossing of the line by another car.
WITH crossings AS (
    SELECT *, row_number() OVER by_time AS place, driver IS DISTINCT FROM lag(driver) OVER by_time AS opens_run
    FROM timing_laps
    WHERE driver IS NOT NULL AND time_ms IS NOT NULL
    WINDOW by_time AS (PARTITION BY series_id, year, round ORDER BY time_ms, row_id)
), followers AS (
    SELECT * REPLACE (
        max(if(opens_run, place - 1, 0)) OVER (PARTITION BY series_id, year, round ORDER BY place) AS place
    )
    FROM crossings
)
SELECT f.row_id, series_id, year, round, f.driver, f.lap_number, a.driver AS ahead_driver,
       f.time_ms - a.time_ms AS gap_ms,
       a.lap_number - f.lap_number AS laps_apart,
       coalesce(f.time_ms - a.time_ms > 2000, true) AS is_clear
FROM followers f LEFT JOIN crossings a USING (series_id, year, round, place)
