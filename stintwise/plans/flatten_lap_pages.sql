-- One typed row per timing of each good page.
-- uses: checked_pages
WITH laps AS (
    SELECT page_id, series_id, year, round, unnest(laps) AS lap FROM checked_pages WHERE NOT is_bad
), timings AS (
    SELECT * EXCLUDE (lap), lap ->> '$.number' AS number, unnest(lap -> '$.Timings[*]') AS timing FROM laps
), split AS (
    SELECT *, [try_cast(p AS DOUBLE) FOR p IN string_split(timing ->> '$.time', ':')] AS parts FROM timings
)
SELECT page_id, series_id, year, round, number::INT AS lap, timing ->> '$.driverId' AS driver_id,
       nullif(timing ->> '$.position', '')::INT AS position,
       CASE WHEN regexp_full_match(timing ->> '$.time', '( *[+-]?[0-9]+ *:){1,2} *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                 AND len([p FOR p IN parts[:-2] IF try_cast(p AS INT) IS NULL]) = 0
            THEN 3600 * coalesce(parts[-3], 0) + 60 * parts[-2] + parts[-1] END AS lap_time_s
FROM split
