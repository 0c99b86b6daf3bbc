-- Each driver's clean-air pace in each race, and its ratio to the field's median.
-- uses: annotated_laps
SELECT *, pace_s / median(pace_s) OVER (PARTITION BY series_id, year, round) AS pace_ratio
FROM (
    SELECT series_id, year, round, driver, count(*) AS clean_laps_n, median(lap_time_s) AS pace_s
    FROM annotated_laps
    WHERE driver IS NOT NULL AND is_clean_air AND lap_time_s > 0
    GROUP BY ALL
    HAVING count(*) >= 5
)
