-- The median over a season's stints of traffic pace minus clean pace.
-- uses: annotated_laps
WITH stints AS (
    SELECT series_id, year, round, driver, stint,
           count(*) FILTER (is_clean_air) AS clean_n, count(*) FILTER (NOT is_clean_air) AS traffic_n,
           median(lap_time_s) FILTER (NOT is_clean_air) - median(lap_time_s) FILTER (is_clean_air) AS cost_s
    FROM annotated_laps WHERE driver IS NOT NULL AND stint IS NOT NULL GROUP BY ALL
)
SELECT series_id, year, driver, count(*) AS stints_n, sum(clean_n)::BIGINT AS clean_laps_n,
       sum(traffic_n)::BIGINT AS traffic_laps_n, round(median(cost_s), 6) AS median_cost_s
FROM stints
WHERE clean_n >= 3 AND traffic_n >= 3
GROUP BY ALL
