-- Holes, conflicts and clock mismatches in each driver's laps.
WITH laps AS (
    SELECT series_id, year, round, driver, lap_number, count(*) AS copies, count(DISTINCT lap_time_ms) AS times_n,
           last(lap_time_ms ORDER BY row_id) AS duration, last(time_ms ORDER BY row_id) AS ended
    FROM timing_laps WHERE driver IS NOT NULL AND lap_number IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT series_id, year, round, driver, lap_number + 1 AS lap_number, ended AS started FROM laps
)
SELECT series_id, year, round, driver, sum(copies)::BIGINT AS rows_n, count(*) AS laps_n,
       max(lap_number) - min(lap_number) + 1 - count(*) AS missing_laps_n,
       count(*) FILTER (times_n > 1) AS conflicting_laps_n,
       count(*) FILTER (abs(ended - started - duration) > 1) AS clock_mismatches_n
FROM laps LEFT JOIN starts USING (series_id, year, round, driver, lap_number)
GROUP BY ALL
