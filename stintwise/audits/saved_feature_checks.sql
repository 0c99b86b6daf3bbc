-- Saved driver rows that break a law of pace statistics.
-- uses: rebuild_comparison
WITH figures AS (
    SELECT series_id, year, dataset, valid_laps_n, clean_air_laps_n AS n, clean_air_lap_time_median_s AS middle,
           clean_air_lap_time_p25_s AS p25, clean_air_best5_median_s AS best5
    FROM rebuild_comparison WHERE error IS NULL AND dataset = 'fastf1'
    UNION ALL
    SELECT series_id, year, dataset, valid_laps_n, valid_laps_n, lap_time_median_s, lap_time_p25_s, best5_median_s
    FROM rebuild_comparison WHERE error IS NULL AND dataset = 'ergast'
)
SELECT series_id, year, dataset, count(*) AS rows_n,
       count(*) FILTER (n + valid_laps_n IS NULL OR valid_laps_n < 1 OR n < 0 OR n > valid_laps_n) AS bad_count_n,
       count(*) FILTER (n = 0 AND coalesce(middle, p25) IS NOT NULL OR n <> 0 AND middle + p25 IS NULL) AS bad_null_n,
       count(*) FILTER (n < 5 AND best5 IS NOT NULL OR n >= 5 AND best5 IS NULL) AS bad_best5_n,
       count(*) FILTER (p25 > middle OR best5 > middle) AS bad_order_n
FROM figures
GROUP BY ALL
