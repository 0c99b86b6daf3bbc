-- What a first copy of the input tables holds for each year.
SELECT table_name, year, count(*) AS rows_n, count(DISTINCT (series_id, round)) AS units_n, units_n AS written_n
FROM (
    SELECT 'timing_laps' AS table_name, series_id, year, round FROM timing_laps
    UNION ALL SELECT 'lap_exports', series_id, year, round FROM lap_exports
    UNION ALL SELECT 'lap_corrections', series_id, year, round FROM lap_corrections
    UNION ALL SELECT 'lap_pages', series_id, year, round FROM lap_pages
    UNION ALL SELECT 'text_laps', series_id, year, round FROM text_laps
    UNION ALL SELECT 'race_lists', series_id, year, 0 FROM race_lists
    UNION ALL SELECT 'fresh_schedules', series_id, year, 0 FROM fresh_schedules
    UNION ALL SELECT 'saved_schedules', series_id, year, 0 FROM saved_schedules
)
GROUP BY table_name, year
