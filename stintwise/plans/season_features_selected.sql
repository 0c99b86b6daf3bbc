-- The timing feed's rows for the opening rounds of 2021 to 2024, at a clean gap of 1.5 seconds.
-- uses: race_calendar, clean_air_features, clean_gap_sweep, race_error_rows
WITH figures AS (
    SELECT s.*, f.lap_time_median_s, 'fastf1' AS dataset
    FROM clean_gap_sweep s JOIN clean_air_features f
      ON (s.series_id, s.year, s.round) = (f.series_id, f.year, f.round)
     AND s.driver IS NOT DISTINCT FROM f.driver AND s.team IS NOT DISTINCT FROM f.team
    WHERE s.clean_gap_s = 1.5
)
SELECT series_id, year, event, round, dataset, driver, team, valid_laps_n, clean_air_laps_n, lap_time_median_s,
       clean_air_lap_time_median_s, clean_air_lap_time_p25_s, clean_air_best5_median_s, clean_gap_s, error
FROM (
    SELECT * FROM race_calendar JOIN figures USING (series_id, year, round)
    UNION ALL BY NAME
    SELECT * FROM race_error_rows
)
WHERE dataset = 'fastf1' AND year BETWEEN 2021 AND 2024 AND round IN (1, 2, 3)
