-- The figures that differ before and after the corrections.
-- uses: clean_air_features, recompute_corrected_races
SELECT coalesce(o.series_id, n.series_id) AS series_id, coalesce(o.year, n.year) AS year,
       coalesce(o.round, n.round) AS round, coalesce(o.driver, n.driver) AS driver, coalesce(o.team, n.team) AS team,
       CASE WHEN o.series_id IS NULL THEN 'added' WHEN n.series_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.valid_laps_n AS old_valid_laps_n, n.valid_laps_n AS new_valid_laps_n,
       o.clean_air_laps_n AS old_clean_laps_n, n.clean_air_laps_n AS new_clean_laps_n,
       o.clean_air_lap_time_median_s AS old_clean_median_s, n.clean_air_lap_time_median_s AS new_clean_median_s
FROM clean_air_features o FULL JOIN recompute_corrected_races n
  ON o.series_id = n.series_id AND o.year = n.year AND o.round = n.round
 AND o.driver IS NOT DISTINCT FROM n.driver AND o.team IS NOT DISTINCT FROM n.team
WHERE o.valid_laps_n IS DISTINCT FROM n.valid_laps_n
   OR o.clean_air_laps_n IS DISTINCT FROM n.clean_air_laps_n
   OR round(o.clean_air_lap_time_median_s, 6) IS DISTINCT FROM round(n.clean_air_lap_time_median_s, 6)
