-- The representative laps.
-- uses: indexed_laps, stint_outlier_filter
SELECT row_id, series_id, year, round, driver, team, lap_number, position, stint, tyre_life, compound,
       lap_time_s, gap_ahead_s, stint_lap_idx,
       coalesce(gap_ahead_s > 2.0, true) OR coalesce(position = 1, false) AS is_clean_air
FROM indexed_laps
WHERE row_id IN (SELECT row_id FROM stint_outlier_filter WHERE non_outlier)
