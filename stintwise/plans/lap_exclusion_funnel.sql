-- The fate of every lap, counted per race.
-- uses: conform_timing_laps, indexed_laps, annotated_laps
WITH fates AS (
    SELECT l.series_id, l.year, l.round,
           CASE WHEN l.lap_time_s IS NULL THEN 'untimed'
                WHEN l.is_accurate IS NOT true THEN 'inaccurate'
                WHEN l.pit_in_time_s IS NOT NULL OR l.pit_out_time_s IS NOT NULL THEN 'pit'
                WHEN l.track_status IS DISTINCT FROM '1' THEN 'not_green'
                WHEN i.row_id IS NULL THEN 'failed_race'
                WHEN i.stint_lap_idx = 1 THEN 'trimmed'
                WHEN a.row_id IS NULL THEN 'outlier'
                WHEN a.is_clean_air THEN 'clean'
                ELSE 'traffic' END AS fate
    FROM conform_timing_laps l
    LEFT JOIN indexed_laps i ON i.row_id = l.row_id
    LEFT JOIN annotated_laps a ON a.row_id = l.row_id
)
SELECT series_id, year, round, count(*) AS rows_n,
       count(*) FILTER (fate = 'untimed') AS untimed_n,
       count(*) FILTER (fate = 'inaccurate') AS inaccurate_n,
       count(*) FILTER (fate = 'pit') AS pit_n,
       count(*) FILTER (fate = 'not_green') AS not_green_n,
       count(*) FILTER (fate = 'failed_race') AS failed_race_n,
       count(*) FILTER (fate = 'trimmed') AS trimmed_n,
       count(*) FILTER (fate = 'outlier') AS outlier_n,
       count(*) FILTER (fate = 'traffic') AS traffic_n,
       count(*) FILTER (fate = 'clean') AS clean_n
FROM fates
GROUP BY ALL
