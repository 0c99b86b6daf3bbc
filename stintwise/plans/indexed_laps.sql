-- The valid laps of the races that do not fail, numbered within their stints.
-- uses: laps_with_gaps
SELECT *,
       if(has_stint, row_number() OVER (pool ORDER BY lap_number, row_id), NULL)::INT AS stint_lap_idx,
       count(*) OVER pool AS pool_laps_n,
       min(row_id) OVER pool AS pool_id
FROM laps_with_gaps
WHERE is_valid
WINDOW pool AS (PARTITION BY series_id, year, round, if(has_stint, driver, NULL), if(has_stint, stint, NULL))
QUALIFY NOT bool_or(lacks_key) OVER (PARTITION BY series_id, year, round)
