-- Each race's deliveries, split at silences of more than three minutes.
WITH silences AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER arrival) > 180000000 AS after_silence
    FROM timing_laps WINDOW arrival AS (PARTITION BY series_id, year, round ORDER BY received_at, row_id)
), bursts AS (
    SELECT *, sum(if(after_silence, 1, 0)) OVER (PARTITION BY series_id, year, round ORDER BY received_at) AS burst
    FROM silences
)
SELECT series_id, year, round, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS rows_n, min(lap_number) AS first_lap, max(lap_number) AS last_lap
FROM bursts
GROUP BY series_id, year, round, burst
