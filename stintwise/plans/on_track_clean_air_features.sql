-- Overall and clean-air pace, with traffic judged by the gap on the road.
-- uses: annotated_laps, on_track_gap
WITH laps AS (
    SELECT a.*, if(coalesce(g.is_clear, true), a.lap_time_s, NULL) AS clean_s
    FROM annotated_laps a LEFT JOIN on_track_gap g USING (row_id)
)
SELECT series_id, year, round, driver, team,
       count(*) AS valid_laps_n,
       count(clean_s) AS clean_air_laps_n,
       median(lap_time_s) AS lap_time_median_s,
       median(clean_s) AS clean_air_lap_time_median_s,
       quantile_cont(clean_s, 0.25) AS clean_air_lap_time_p25_s,
       if(count(clean_s) >= 5, list_sort(list(clean_s))[3], NULL) AS clean_air_best5_median_s,
       2.0::DOUBLE AS clean_gap_s
FROM laps
GROUP BY ALL
