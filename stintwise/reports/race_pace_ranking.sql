-- Rank by pace against place at the finish.
-- uses: driver_paces
WITH last_laps AS (
    SELECT * FROM timing_laps
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL AND time_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, year, round, driver ORDER BY lap_number DESC, row_id DESC) = 1
), finishers AS (
    SELECT series_id, year, round, driver, row_number() OVER at_the_flag::INT AS finish_place
    FROM last_laps WINDOW at_the_flag AS (PARTITION BY series_id, year, round ORDER BY lap_number DESC, time_ms, driver)
), ranks AS (
    SELECT series_id, year, round, driver, pace_s, rank() OVER (race ORDER BY round(pace_s, 6))::INT AS pace_rank,
           round(pace_s - min(pace_s) OVER race, 6) AS behind_best_s
    FROM driver_paces WINDOW race AS (PARTITION BY series_id, year, round)
)
SELECT *, pace_rank - finish_place AS places_gained
FROM ranks LEFT JOIN finishers USING (series_id, year, round, driver)
