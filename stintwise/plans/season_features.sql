-- Driver rows of both feeds and error rows, for the races on the calendar.
-- uses: race_calendar, clean_air_features, pace_only_features, race_error_rows
SELECT series_id, year, event, round, dataset, driver, team, valid_laps_n, clean_air_laps_n, lap_time_median_s,
       clean_air_lap_time_median_s, clean_air_lap_time_p25_s, clean_air_best5_median_s, clean_gap_s,
       lap_time_p25_s, best5_median_s, error
FROM (
    SELECT *, 'fastf1' AS dataset FROM race_calendar JOIN clean_air_features USING (series_id, year, round)
    UNION ALL BY NAME
    SELECT *, 'ergast' AS dataset FROM race_calendar JOIN pace_only_features USING (series_id, year, round)
    UNION ALL BY NAME
    SELECT * FROM race_error_rows
)
