-- Valid laps judged against their whole race.
-- uses: valid_laps
WITH centred AS (
    SELECT row_id, series_id, year, round, driver, lap_number, lap_time_s,
           median(lap_time_s) OVER (PARTITION BY series_id, year, round) AS race_median_s
    FROM valid_laps
), spread AS (
    SELECT *, median(abs(lap_time_s - race_median_s)) OVER (PARTITION BY series_id, year, round) AS race_mad_s
    FROM centred
)
SELECT *, race_mad_s = 0 OR abs(0.6745 * (lap_time_s - race_median_s) / race_mad_s) <= 4.5 AS non_outlier FROM spread
