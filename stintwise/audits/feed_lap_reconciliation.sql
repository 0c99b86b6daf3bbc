-- Agreement of the feeds per lap number and position.
-- uses: flatten_lap_pages
WITH timing AS (
    SELECT series_id, year, round, lap_number AS lap, position, min(lap_time_ms) AS a FROM timing_laps
    WHERE lap_number IS NOT NULL AND position IS NOT NULL AND lap_time_ms IS NOT NULL GROUP BY ALL
), pace_only AS (
    SELECT series_id, year, round, lap, position, min(round(lap_time_s * 1000)::BIGINT) AS b FROM flatten_lap_pages
    WHERE position IS NOT NULL AND lap_time_s IS NOT NULL GROUP BY ALL
)
SELECT series_id, year, round, count(*) FILTER (a = b) AS equal_n, count(*) FILTER (a <> b) AS different_n,
       count(*) FILTER (b IS NULL) AS timing_only_n, count(*) FILTER (a IS NULL) AS pace_only_n,
       max(abs(a - b)) AS max_difference_ms
FROM timing FULL JOIN pace_only USING (series_id, year, round, lap, position)
GROUP BY ALL
