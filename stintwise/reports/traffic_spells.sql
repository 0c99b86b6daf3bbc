-- Runs of laps behind the same car.
-- uses: gap_to_car_ahead
WITH first_rows AS (
    SELECT * FROM gap_to_car_ahead
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY series_id, year, round, driver, lap_number)
), held_up AS (
    SELECT *, lap_number - row_number() OVER duel AS spell
    FROM first_rows
    WHERE NOT is_clean_air AND ahead_driver <> driver
    WINDOW duel AS (PARTITION BY series_id, year, round, driver, ahead_driver ORDER BY lap_number)
)
SELECT series_id, year, round, driver, min(lap_number) AS first_lap, max(lap_number) AS last_lap, ahead_driver,
       count(*) AS laps_n, min(gap_ahead_s) AS min_gap_s, max(gap_ahead_s) AS max_gap_s
FROM held_up
GROUP BY series_id, year, round, driver, ahead_driver, spell
HAVING count(*) >= 3
