-- Every lap's gap and clean-air flag.
-- uses: laps_with_gaps
SELECT row_id, series_id, year, round, driver, lap_number, position, ahead_row_id, ahead_driver, gap_ahead_s,
       coalesce(gap_ahead_s > 2.0, true) OR coalesce(position = 1, false) AS is_clean_air
FROM laps_with_gaps
