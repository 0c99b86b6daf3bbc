-- The mean rank correlation of each pace statistic between consecutive races.
-- uses: clean_air_features, pace_only_features
WITH entries AS (
    SELECT * FROM (
        SELECT *, 'fastf1' AS dataset FROM clean_air_features
        UNION ALL BY NAME
        SELECT *, 'ergast' AS dataset FROM pace_only_features
    )
    WHERE driver IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, year, round, dataset, driver ORDER BY valid_laps_n DESC, team NULLS LAST
    ) = 1
), figures AS (
    SELECT series_id, year, dataset, race, driver, statistic, round(value, 6) AS value
    FROM (SELECT *, dense_rank() OVER (PARTITION BY series_id, year, dataset ORDER BY round) AS race FROM entries)
    UNPIVOT (value FOR statistic IN (
        lap_time_median_s, clean_air_lap_time_median_s, clean_air_lap_time_p25_s, clean_air_best5_median_s,
        lap_time_p25_s, best5_median_s
    ))
), ranked AS (
    SELECT series_id, year, dataset, race, statistic,
           rank() OVER (pair ORDER BY value) + count(*) OVER (pair ORDER BY value) AS rank_now,
           rank() OVER (pair ORDER BY earlier) + count(*) OVER (pair ORDER BY earlier) AS rank_before
    FROM figures
    JOIN (SELECT * EXCLUDE (race, value), race + 1 AS race, value AS earlier FROM figures)
         USING (series_id, year, dataset, race, driver, statistic)
    WINDOW pair AS (PARTITION BY series_id, year, dataset, race, statistic)
), pairs AS (
    SELECT series_id, year, dataset, race, statistic, corr(rank_now, rank_before) AS correlation
    FROM ranked
    GROUP BY ALL
    HAVING count(*) >= 3 AND min(rank_now) < max(rank_now) AND min(rank_before) < max(rank_before)
)
SELECT series_id, dataset, statistic, count(*) AS race_pairs_n, avg(correlation) AS mean_correlation
FROM pairs
GROUP BY ALL
