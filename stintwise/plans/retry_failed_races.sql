-- What a new run gives for each race and feed whose saved rows are missing or failed.
-- uses: rebuild_comparison, race_calendar, season_features
WITH units AS (
    SELECT DISTINCT series_id, year, round, unnest(['fastf1', 'ergast']) AS dataset FROM race_calendar
), saved AS (
    SELECT series_id, year, round, dataset, count(error) > 0 AS failed FROM rebuild_comparison GROUP BY ALL
)
SELECT series_id, year, round, dataset, if(failed, 'failed', 'missing') AS reason,
       coalesce(max(error), if(count(valid_laps_n) > 0, 'recovered', 'empty')) AS outcome,
       count(valid_laps_n) AS driver_rows_n,
       coalesce(sum(valid_laps_n), 0)::BIGINT AS valid_laps_n
FROM units
LEFT JOIN saved USING (series_id, year, round, dataset)
LEFT JOIN season_features USING (series_id, year, round, dataset)
WHERE failed IS NOT false
GROUP BY ALL
