-- Quartiles of the time lost in each band of gaps.
-- uses: annotated_laps
WITH losses AS (
    SELECT series_id, round(gap_ahead_s * 1000)::BIGINT AS gap_ms,
           lap_time_s - median(if(is_clean_air, lap_time_s, NULL)) OVER of_stint AS loss_s
    FROM annotated_laps
    WHERE driver IS NOT NULL AND stint IS NOT NULL
    WINDOW of_stint AS (PARTITION BY series_id, year, round, driver, stint)
    QUALIFY sum(is_clean_air::INT) OVER of_stint >= 3
)
SELECT series_id, least(gap_ms // 500 * 500, 5000)::INT AS gap_from_ms, count(*) AS laps_n,
       round(quantile_cont(loss_s, 0.25), 6) AS loss_p25_s,
       round(median(loss_s), 6) AS loss_median_s,
       round(quantile_cont(loss_s, 0.75), 6) AS loss_p75_s
FROM losses
WHERE gap_ms >= 0
GROUP BY ALL
