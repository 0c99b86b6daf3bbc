-- One row per race of each list whose rounds are all integers.
WITH races AS (
    SELECT list_id, series_id, year,
           unnest(if(json_valid(body), body, NULL)::JSON -> '$.MRData.RaceTable.Races[*]') AS race
    FROM race_lists
), typed AS (
    SELECT list_id, series_id, year,
           try_cast(regexp_extract(race ->> '$.round', '^ *[+-]?[0-9]+ *$') AS INT) AS round,
           race ->> '$.raceName' AS race_name,
           race ->> '$.Circuit.circuitId' AS circuit_id,
           race ->> '$.date' AS race_date
    FROM races
)
SELECT * FROM typed QUALIFY bool_and(round IS NOT NULL) OVER (PARTITION BY list_id)
