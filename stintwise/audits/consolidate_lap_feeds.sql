-- Every lap of either feed with its first positive time, and where that came from.
-- uses: flatten_lap_pages, match_drivers_across_feeds
WITH kept AS (
    SELECT * FROM timing_laps
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, year, round, driver, lap_number ORDER BY row_id DESC) = 1
), timed AS (
    SELECT series_id, year, round, driver, lap_number, row_id, if(lap_time_ms > 0, lap_time_ms, NULL) AS timing,
           if(time_ms > start_ms, time_ms - start_ms, NULL) AS clock
    FROM kept
    LEFT JOIN (SELECT series_id, year, round, driver, lap_number + 1 AS lap_number, time_ms AS start_ms FROM kept)
         USING (series_id, year, round, driver, lap_number)
), listed AS (
    SELECT series_id, year, round, driver, lap AS lap_number,
           min(round(lap_time_s * 1000)::BIGINT) FILTER (round(lap_time_s * 1000) > 0) AS pace_only
    FROM flatten_lap_pages JOIN match_drivers_across_feeds USING (series_id, year, driver_id)
    WHERE is_mutual
    GROUP BY ALL
)
SELECT series_id, year, round, driver, lap_number, row_id, coalesce(timing, pace_only, clock) AS lap_time_ms,
       CASE WHEN timing > 0 THEN 'timing' WHEN pace_only > 0 THEN 'pace_only' WHEN clock > 0 THEN 'clock' END AS source,
       coalesce(timing <> pace_only, false) AS conflicts
FROM timed FULL JOIN listed USING (series_id, year, round, driver, lap_number)
