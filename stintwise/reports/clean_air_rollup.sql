-- The share of clean laps at four levels.
-- uses: annotated_laps
SELECT CASE grouping(series_id, year, team) WHEN 0 THEN 'team' WHEN 1 THEN 'season' WHEN 3 THEN 'series'
            ELSE 'all' END AS level,
       series_id, year, team, count(DISTINCT (series_id, year, round)) AS races_n,
       count(DISTINCT (series_id, driver)) FILTER (driver IS NOT NULL) AS drivers_n,
       count(*) AS valid_laps_n, count(*) FILTER (is_clean_air) AS clean_air_laps_n,
       avg(is_clean_air::INT) AS clean_share
FROM annotated_laps
GROUP BY ROLLUP (series_id, year, team)
HAVING count(*) > 0
