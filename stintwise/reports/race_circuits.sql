-- The circuit of each race that has one.
-- uses: flatten_race_list
SELECT series_id, year, round, min(circuit_id) AS circuit_id
FROM flatten_race_list WHERE circuit_id IS NOT NULL GROUP BY ALL
