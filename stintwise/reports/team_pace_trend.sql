-- Each team's median ratio to the fastest team, this season and the one before.
-- uses: annotated_laps
WITH paces AS (
    SELECT series_id, year, round, lower(trim(team, ' ')) AS team, median(lap_time_s) AS pace_s
    FROM annotated_laps
    WHERE is_clean_air AND lap_time_s > 0 AND trim(team, ' ') <> ''
    GROUP BY ALL
    HAVING count(*) >= 5
), seasons AS (
    SELECT series_id, year, team, count(*) AS races_n, median(ratio) AS median_ratio
    FROM (SELECT *, pace_s / min(pace_s) OVER (PARTITION BY series_id, year, round) AS ratio FROM paces)
    GROUP BY ALL
)
SELECT * FROM seasons
LEFT JOIN (
    SELECT series_id, year + 1 AS year, team, median_ratio AS prior_ratio FROM seasons
) USING (series_id, year, team)
