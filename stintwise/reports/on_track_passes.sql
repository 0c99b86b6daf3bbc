-- Pairs of cars whose order flips between two racing laps.
WITH racing AS (
    SELECT * FROM timing_laps
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL AND position IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY series_id, year, round, driver, lap_number)
        AND track_status = '1' AND pit_in_time_ms IS NULL AND pit_out_time_ms IS NULL
), moves AS (
    SELECT series_id, year, round, driver, lap_number, position, was, clock
    FROM racing JOIN (
        SELECT series_id, year, round, driver, lap_number + 1 AS lap_number, position AS was, time_ms AS clock
        FROM racing
    ) USING (series_id, year, round, driver, lap_number)
)
SELECT series_id, year, round, lap_number, a.driver, b.driver AS passed_driver, a.position AS position_after,
       a.clock - b.clock AS gap_before_ms
FROM moves a JOIN moves b USING (series_id, year, round, lap_number)
WHERE a.was > b.was AND a.position < b.position
