-- In-laps paired with their out-laps.
-- uses: valid_laps
WITH latest AS (
    SELECT * FROM timing_laps
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY series_id, year, round, driver, lap_number)
), normal AS (
    SELECT series_id, year, round, driver, median(lap_time_s) AS normal_lap_s
    FROM valid_laps SEMI JOIN latest USING (row_id) GROUP BY ALL
)
SELECT series_id, year, round, driver, i.lap_number AS in_lap, o.pit_out_time_ms - i.pit_in_time_ms AS lane_time_ms,
       i.compound AS compound_before, o.compound AS compound_after, normal_lap_s,
       round((i.lap_time_ms + o.lap_time_ms)::DOUBLE / 1000 - 2 * normal_lap_s, 6) AS loss_s,
       coalesce(i.track_status = '1' AND o.track_status = '1', false) AS under_green
FROM latest i
JOIN latest o USING (series_id, year, round, driver)
LEFT JOIN normal USING (series_id, year, round, driver)
WHERE o.lap_number = i.lap_number + 1 AND i.pit_in_time_ms IS NOT NULL AND o.pit_out_time_ms IS NOT NULL
