-- How late laps arrive, per series and UTC day.
SELECT series_id, make_timestamp(epoch_us(lap_end_at))::DATE AS lap_date, count(*) AS rows_n,
       count(*) FILTER (delay_s > 60) AS late_n, count(*) FILTER (delay_s > 3600) AS very_late_n,
       count(*) FILTER (delay_s < 0) AS early_n, max(delay_s) AS max_delay_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us(lap_end_at)) / 1e6 AS delay_s FROM timing_laps)
WHERE lap_end_at IS NOT NULL
GROUP BY ALL
