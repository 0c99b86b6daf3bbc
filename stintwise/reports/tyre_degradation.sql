-- The least-squares line of lap time on tyre age in each stint.
-- uses: annotated_laps
SELECT series_id, year, round, driver, stint, min(upper(trim(compound, ' '))) AS compound, count(*) AS laps_n,
       regr_slope(lap_time_s, tyre_life) AS slope_s, regr_intercept(lap_time_s, tyre_life) AS new_tyre_lap_s
FROM annotated_laps
WHERE is_clean_air AND driver IS NOT NULL AND stint IS NOT NULL AND tyre_life IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5 AND count(DISTINCT tyre_life) >= 2
