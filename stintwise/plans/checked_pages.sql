-- Each saved page with the laps of its first race, and whether it is bad.
WITH parsed AS (
    SELECT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON -> '$.MRData' AS data FROM lap_pages
), opened AS (
    SELECT * EXCLUDE (data), data ->> '$.total' AS total, json_type(data, '$.RaceTable.Races') AS races_type,
           data -> '$.RaceTable.Races[0].Laps[*]' AS laps,
           data ->> '$.RaceTable.Races[0].Laps[*].Timings[*].position' AS positions
    FROM parsed
), numbers AS (
    SELECT *, [coalesce(lap ->> '$.number', 'missing') FOR lap IN laps] || [p FOR p IN positions IF p <> ''] AS texts
    FROM opened
)
SELECT page_id, series_id, year, round, page_offset, total, laps,
       NOT coalesce(
           races_type = 'ARRAY'
           AND regexp_full_match(total, ' *[+-]?[0-9]+ *')
           AND len([t FOR t IN texts IF NOT regexp_full_match(t, ' *[+-]?[0-9]+ *') OR try_cast(t AS INT) IS NULL]) = 0,
           false
       ) AS is_bad
FROM numbers
