-- The clean-air figures under each way of trimming stints.
-- uses: indexed_laps
WITH centred AS (
    SELECT *, median(lap_time_s) OVER (PARTITION BY pool_id, drop_first, drop_last) AS median_s
    FROM (
        SELECT *, unnest([false, false, true, true]) AS drop_first, unnest([false, true, false, true]) AS drop_last
        FROM indexed_laps
    )
    WHERE NOT has_stint OR NOT (drop_first AND stint_lap_idx = 1 OR drop_last AND stint_lap_idx = pool_laps_n)
), spread AS (
    SELECT *, median(abs(lap_time_s - median_s)) OVER (PARTITION BY pool_id, drop_first, drop_last) AS mad_s,
           if(gap_ahead_s IS NULL OR gap_ahead_s > 2.0 OR position = 1, lap_time_s, NULL) AS clean_s
    FROM centred
)
SELECT drop_first, drop_last, series_id, year, round, driver, team,
       count(*) AS valid_laps_n,
       count(clean_s) AS clean_air_laps_n,
       median(lap_time_s) AS lap_time_median_s,
       median(clean_s) AS clean_air_lap_time_median_s,
       quantile_cont(clean_s, 0.25) AS clean_air_lap_time_p25_s,
       if(count(clean_s) >= 5, list_sort(list(clean_s))[3], NULL) AS clean_air_best5_median_s,
       2.0::DOUBLE AS clean_gap_s
FROM spread
WHERE mad_s = 0 OR abs(0.6745 * (lap_time_s - median_s) / mad_s) <= 4.5
GROUP BY ALL
