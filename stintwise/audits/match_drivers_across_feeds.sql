-- Each driver's id on the other feed, by the number of laps with equal times.
-- uses: flatten_lap_pages
WITH votes AS (
    SELECT series_id, year, driver, driver_id, count(DISTINCT (round, lap_number)) AS votes_n
    FROM timing_laps
    JOIN (SELECT *, lap AS lap_number, round(lap_time_s * 1000)::BIGINT AS lap_time_ms FROM flatten_lap_pages)
         USING (series_id, year, round, lap_number, lap_time_ms)
    WHERE driver IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(lead(votes_n) OVER of_driver, 0) AS runner_up_votes_n, row_number() OVER of_id = 1 AS is_mutual
FROM votes
WINDOW of_driver AS (PARTITION BY series_id, year, driver ORDER BY votes_n DESC, driver_id),
       of_id AS (PARTITION BY series_id, year, driver_id ORDER BY votes_n DESC, driver)
QUALIFY row_number() OVER of_driver = 1
