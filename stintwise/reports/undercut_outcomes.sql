-- Stops made within two seconds of a rival who stopped one to five laps later, and the gap once both were out.
-- uses: pit_stop_losses
WITH latest AS (
    SELECT (series_id, year, round) AS race, * FROM timing_laps
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY series_id, year, round, driver, lap_number)
), stops AS (
    SELECT (series_id, year, round) AS race, series_id, year, round, driver, in_lap FROM pit_stop_losses
), duels AS (
    SELECT stop.*, other.driver AS rival, min(answer.in_lap) AS rival_in_lap,
           own.time_ms - other.time_ms AS gap_before_ms
    FROM stops stop
    JOIN latest own ON own.race = stop.race AND own.driver = stop.driver AND own.lap_number = stop.in_lap - 1
    JOIN latest other ON other.race = own.race AND other.lap_number = own.lap_number
    JOIN stops answer ON answer.race = stop.race AND answer.driver = other.driver AND answer.in_lap >= stop.in_lap
    WHERE own.time_ms - other.time_ms BETWEEN 1 AND 2000
    GROUP BY ALL
)
SELECT duels.series_id, duels.year, duels.round, duels.driver, in_lap, rival, rival_in_lap, gap_before_ms,
       max(time_ms) FILTER (lap.driver <> rival AND lap_number = rival_in_lap + 1)
           - max(time_ms) FILTER (lap.driver = rival AND lap_number = rival_in_lap + 1) AS gap_after_ms,
       gap_after_ms < 0 AS succeeded,
       count(*) FILTER (track_status = '1') = 2 * (rival_in_lap - in_lap + 2) AND count(pit_in_time_ms) = 2
           AS undisturbed
FROM duels
JOIN latest lap
  ON lap.race = duels.race AND lap.driver IN (duels.driver, rival) AND lap_number BETWEEN in_lap AND rival_in_lap + 1
WHERE rival_in_lap - in_lap BETWEEN 1 AND 5
GROUP BY duels.series_id, duels.year, duels.round, duels.driver, in_lap, rival, rival_in_lap, gap_before_ms
