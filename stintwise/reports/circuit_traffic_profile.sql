-- Traffic at each circuit.
-- uses: annotated_laps, race_circuits
SELECT circuit_id, count(DISTINCT (series_id, year, round)) AS races_n, count(*) AS valid_laps_n,
       avg((NOT is_clean_air)::INT) AS traffic_share, round(median(gap_ahead_s), 6) AS median_gap_s
FROM annotated_laps LEFT JOIN race_circuits USING (series_id, year, round)
GROUP BY ALL
