-- Season table of drivers by median pace ratio.
-- uses: driver_paces
SELECT *, rank() OVER (PARTITION BY series_id, year ORDER BY round(median_ratio, 9))::INT AS season_rank
FROM (
    SELECT series_id, year, driver, count(*) AS races_n, sum(clean_laps_n)::BIGINT AS clean_laps_n,
           median(pace_ratio) AS median_ratio, min(pace_ratio) AS best_ratio
    FROM driver_paces GROUP BY ALL
)
