-- Both feeds' figures side by side.
-- uses: clean_air_features, pace_only_features, match_drivers_across_feeds
SELECT series_id, year, round, driver, team, driver_id, valid_laps_n, lap_time_median_s, clean_air_lap_time_median_s,
       pace_only_laps_n, pace_only_median_s,
       pace_only_median_s / nullif(clean_air_lap_time_median_s, 0) AS raw_to_clean_ratio
FROM clean_air_features
LEFT JOIN (SELECT * FROM match_drivers_across_feeds WHERE is_mutual) USING (series_id, year, driver)
LEFT JOIN (
    SELECT series_id, year, round, driver AS driver_id, valid_laps_n AS pace_only_laps_n,
           lap_time_median_s AS pace_only_median_s
    FROM pace_only_features
) USING (series_id, year, round, driver_id)
