-- The pairs with at least one percent of a series' following laps.
-- uses: gap_to_car_ahead
SELECT series_id, driver, ahead_driver, count(*) AS laps_n,
       sum(count(*)) OVER (PARTITION BY series_id)::BIGINT AS series_laps_n
FROM gap_to_car_ahead
WHERE NOT is_clean_air AND driver <> ahead_driver
GROUP BY series_id, driver, ahead_driver
QUALIFY laps_n * 100 >= series_laps_n
