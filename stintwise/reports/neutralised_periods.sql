-- Runs of neutralised lap numbers.
WITH flagged AS (
    SELECT *, lap_number - dense_rank() OVER (PARTITION BY series_id, year, round ORDER BY lap_number) AS run
    FROM timing_laps WHERE lap_number IS NOT NULL AND regexp_matches(track_status, '[4567]')
)
SELECT series_id, year, round, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       CASE WHEN bool_or(contains(track_status, '5')) THEN 'red_flag'
            WHEN bool_or(contains(track_status, '4')) THEN 'safety_car'
            ELSE 'virtual' END AS kind,
       count(DISTINCT driver) AS drivers_n,
       count(DISTINCT driver) FILTER (pit_in_time_ms IS NOT NULL) AS pitted_drivers_n
FROM flagged
GROUP BY series_id, year, round, run
