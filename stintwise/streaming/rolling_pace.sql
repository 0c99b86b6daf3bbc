-- Pace in ten-minute windows that start every five minutes.
-- uses: valid_laps
SELECT series_id, year, round, to_timestamp((epoch_us(lap_end_at) // 300000000 - steps_back) * 300) AS window_start,
       count(*) AS laps_n, sum(lap_time_ms) / count(*) / 1000 AS mean_lap_s, min(lap_time_s) AS best_lap_s
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM valid_laps WHERE lap_end_at IS NOT NULL)
GROUP BY ALL
