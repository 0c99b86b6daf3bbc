-- Mean pace ratio over a driver's earlier races.
-- uses: driver_paces
SELECT series_id, year, round, driver, pace_ratio, row_number() OVER career - 1 AS prior_races_n,
       avg(pace_ratio) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form_ratio,
       avg(pace_ratio) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS career_ratio
FROM driver_paces
WINDOW career AS (PARTITION BY series_id, driver ORDER BY year, round)
