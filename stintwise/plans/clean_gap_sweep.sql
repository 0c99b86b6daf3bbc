-- The clean-air figures at six thresholds.
-- uses: annotated_laps
WITH swept AS (
    SELECT *, if(gap_ahead_s IS NULL OR gap_ahead_s > clean_gap_s OR position = 1, lap_time_s, NULL) AS clean_s
    FROM (SELECT *, unnest([0.5, 1.0, 1.5, 2.0, 3.0, 5.0]::DOUBLE[]) AS clean_gap_s FROM annotated_laps)
)
SELECT series_id, year, round, driver, team, clean_gap_s,
       count(*) AS valid_laps_n,
       count(clean_s) AS clean_air_laps_n,
       median(clean_s) AS clean_air_lap_time_median_s,
       quantile_cont(clean_s, 0.25) AS clean_air_lap_time_p25_s,
       if(count(clean_s) >= 5, list_sort(list(clean_s))[3], NULL) AS clean_air_best5_median_s
FROM swept
GROUP BY ALL
