-- Meetings of team-mates over a season.
-- uses: clean_air_features
WITH seats AS (
    SELECT * FROM clean_air_features WHERE clean_air_laps_n >= 5
), meetings AS (
    SELECT series_id, year, team, a.driver AS driver_a, b.driver AS driver_b,
           round(a.clean_air_lap_time_median_s - b.clean_air_lap_time_median_s, 6) AS delta_s
    FROM seats a JOIN seats b USING (series_id, year, round, team)
    WHERE a.driver < b.driver
)
SELECT series_id, year, team, driver_a, driver_b, count(*) AS races_n, count(*) FILTER (delta_s < 0) AS a_faster_n,
       count(*) FILTER (delta_s > 0) AS b_faster_n, round(median(delta_s), 6) AS median_delta_s
FROM meetings
GROUP BY ALL
