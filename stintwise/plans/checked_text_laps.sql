-- Every text lap typed, and whether it is rejected.
SELECT series_id, year, round, typed_lap AS lap, driver_id, typed_position AS position,
       CASE WHEN regexp_full_match(lap_time, '( *[+-]?[0-9]+ *:){1,2} *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                 AND len([p FOR p IN parts[:-2] IF try_cast(p AS INT) IS NULL]) = 0
            THEN 3600 * coalesce(parts[-3], 0) + 60 * parts[-2] + parts[-1] END AS lap_time_s,
       typed_lap IS NULL OR (has_position AND typed_position IS NULL) AS is_bad
FROM (
    SELECT *, try_cast(regexp_extract(lap, '^ *[+-]?[0-9]+ *$') AS INT) AS typed_lap,
           try_cast(regexp_extract(position, '^ *[+-]?[0-9]+ *$') AS INT) AS typed_position,
           coalesce(position, '') <> '' AS has_position,
           [try_cast(p AS DOUBLE) FOR p IN string_split(lap_time, ':')] AS parts
    FROM text_laps
)
