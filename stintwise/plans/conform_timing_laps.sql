-- Timing laps in seconds, with the columns that a race's export lacked told apart from nulls.
SELECT row_id, series_id, year, round, driver, team, lap_number,
       lap_time_ms::DOUBLE / 1000 AS lap_time_s,
       time_ms::DOUBLE / 1000 AS time_s,
       position, stint, tyre_life, compound,
       if(list_contains(absent, 'track_status'), '1', track_status) AS track_status,
       if(list_contains(absent, 'is_accurate'), true, is_accurate) AS is_accurate,
       pit_in_time_ms::DOUBLE / 1000 AS pit_in_time_s,
       pit_out_time_ms::DOUBLE / 1000 AS pit_out_time_s,
       NOT list_contains(absent, 'stint') AS has_stint,
       NOT list_has_any(absent, ['lap_number', 'position', 'time_ms']) AS has_gap_inputs
FROM (
    SELECT *, coalesce(absent_columns, []) AS absent
    FROM timing_laps LEFT JOIN lap_exports USING (series_id, year, round)
)
