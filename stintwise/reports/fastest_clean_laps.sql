-- The five fastest clean laps per series and circuit.
-- uses: annotated_laps, race_circuits
SELECT series_id, circuit_id,
       row_number() OVER (PARTITION BY series_id, circuit_id ORDER BY lap_time_s, year, round, row_id)::INT AS place,
       year, round, driver, lap_number, row_id, lap_time_s
FROM annotated_laps JOIN race_circuits USING (series_id, year, round)
WHERE is_clean_air AND lap_time_s > 0
QUALIFY place <= 5
