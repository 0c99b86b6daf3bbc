-- Each driver's latest lap, best lap and pit entries.
SELECT series_id, year, round, driver, max(lap_number) AS last_lap,
       last(position ORDER BY lap_number, row_id) AS position,
       last(time_ms ORDER BY lap_number, row_id) AS time_ms,
       last(stint ORDER BY lap_number, row_id) AS stint,
       min(lap_time_ms) FILTER (is_accurate AND lap_time_ms > 0) AS best_lap_ms,
       count(DISTINCT lap_number) FILTER (pit_in_time_ms IS NOT NULL) AS pit_entries_n
FROM timing_laps
WHERE driver IS NOT NULL AND lap_number IS NOT NULL
GROUP BY ALL
