-- The laps left after trimming, judged against their stint.
-- uses: indexed_laps
WITH centred AS (
    SELECT *, median(lap_time_s) OVER (PARTITION BY pool_id) AS median_s
    FROM indexed_laps WHERE stint_lap_idx IS DISTINCT FROM 1
), spread AS (
    SELECT *, median(abs(lap_time_s - median_s)) OVER (PARTITION BY pool_id) AS mad_s FROM centred
)
SELECT row_id, series_id, year, round, driver, lap_number, stint, stint_lap_idx, lap_time_s, median_s, mad_s,
       mad_s = 0 OR abs(0.6745 * (lap_time_s - median_s) / mad_s) <= 4.5 AS non_outlier
FROM spread
