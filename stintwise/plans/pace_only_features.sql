-- Pace over all timed laps of the races without a bad page.
-- uses: checked_pages, flatten_lap_pages
SELECT series_id, year, round, driver_id AS driver, count(*) AS valid_laps_n,
       median(lap_time_s) AS lap_time_median_s,
       quantile_cont(lap_time_s, 0.25) AS lap_time_p25_s,
       if(count(*) >= 5, list_sort(list(lap_time_s))[3], NULL) AS best5_median_s
FROM flatten_lap_pages ANTI JOIN (SELECT * FROM checked_pages WHERE is_bad) USING (series_id, year, round)
WHERE lap_time_s IS NOT NULL
GROUP BY ALL
