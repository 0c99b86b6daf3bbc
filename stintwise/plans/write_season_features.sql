-- What each season export holds.
-- uses: season_features
WITH headers (dataset, header) AS (
    VALUES ('fastf1', ['series_id', 'year', 'event', 'round', 'dataset', 'Driver', 'Team', 'valid_laps_n',
                       'clean_air_laps_n', 'lap_time_median_s', 'clean_air_lap_time_median_s',
                       'clean_air_lap_time_p25_s', 'clean_air_best5_median_s', 'clean_gap_s', 'error']),
           ('ergast', ['series_id', 'year', 'event', 'round', 'dataset', 'Driver', 'valid_laps_n',
                       'lap_time_median_s', 'lap_time_p25_s', 'best5_median_s', 'error'])
)
SELECT dataset, year, header, count(series_id) AS rows_n, count(error) AS error_rows_n,
       count(DISTINCT (series_id, round)) FILTER (series_id IS NOT NULL) AS races_n,
       count(DISTINCT nullif(event, '')) AS events_n,
       coalesce(sum(valid_laps_n), 0)::BIGINT AS valid_laps_n
FROM (SELECT *, unnest(range(2020, 2026))::INT AS year FROM headers)
LEFT JOIN season_features USING (dataset, year)
GROUP BY ALL
