-- Clean-air figures computed afresh over all laps after the corrections.
-- uses: deciding_corrections, merge_lap_corrections
WITH noted AS (
    SELECT *, coalesce(absent_columns, []) AS absent, lap_time_ms::DOUBLE / 1000 AS x, time_ms::DOUBLE / 1000 AS clock,
           row_number() OVER (ORDER BY correction_id NULLS FIRST, row_id) AS arrival
    FROM merge_lap_corrections LEFT JOIN lap_exports USING (series_id, year, round)
), gaps AS (
    SELECT *, NOT list_contains(absent, 'stint') AS has_stint,
           if(lap_number IS NULL OR list_contains(absent, 'position'), NULL, clock - lag(clock) OVER race_order) AS gap
    FROM noted
    WINDOW race_order AS (PARTITION BY series_id, year, round, lap_number ORDER BY position NULLS LAST, arrival)
), trimmed AS (
    SELECT *, min(arrival) OVER pool AS pool_id, if(gap IS NULL OR gap > 2.0 OR position = 1, x, NULL) AS clean_s
    FROM gaps
    WHERE x IS NOT NULL AND pit_in_time_ms IS NULL AND pit_out_time_ms IS NULL
      AND (is_accurate OR list_contains(absent, 'is_accurate'))
      AND (track_status = '1' OR list_contains(absent, 'track_status'))
    WINDOW race AS (PARTITION BY series_id, year, round),
           pool AS (PARTITION BY series_id, year, round, if(has_stint, driver, NULL), if(has_stint, stint, NULL))
    QUALIFY NOT has_stint
         OR row_number() OVER (pool ORDER BY lap_number, arrival) > 1
            AND NOT bool_or(driver IS NULL OR stint IS NULL OR lap_number IS NULL) OVER race
), spread AS (
    SELECT *, median(abs(x - centre)) OVER (PARTITION BY pool_id) AS mad_s
    FROM (SELECT *, median(x) OVER (PARTITION BY pool_id) AS centre FROM trimmed)
)
SELECT series_id, year, round, driver, team,
       count(*) AS valid_laps_n,
       count(clean_s) AS clean_air_laps_n,
       median(x) AS lap_time_median_s,
       median(clean_s) AS clean_air_lap_time_median_s,
       quantile_cont(clean_s, 0.25) AS clean_air_lap_time_p25_s,
       if(count(clean_s) >= 5, list_sort(list(clean_s))[3], NULL) AS clean_air_best5_median_s,
       2.0::DOUBLE AS clean_gap_s,
       coalesce(touched, false) AS recomputed
FROM spread
LEFT JOIN (
    SELECT DISTINCT series_id, year, round, true AS touched FROM deciding_corrections
) USING (series_id, year, round)
WHERE mad_s = 0 OR abs(0.6745 * (x - centre) / mad_s) <= 4.5
GROUP BY ALL
