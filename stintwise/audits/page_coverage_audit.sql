-- Pages and timings per race, against the declared total.
-- uses: checked_pages, flatten_lap_pages
WITH page_counts AS (
    SELECT series_id, year, round, count(*) AS pages_n, count(*) - count(DISTINCT page_offset) AS repeated_pages_n,
           count(*) FILTER (is_bad) AS bad_pages_n, max(try_cast(total AS BIGINT)) FILTER (NOT is_bad) AS declared_total
    FROM checked_pages GROUP BY ALL
), timing_counts AS (
    SELECT series_id, year, round, count(*) AS all_n, count(DISTINCT (lap, driver_id)) AS distinct_n
    FROM flatten_lap_pages GROUP BY ALL
)
SELECT page_counts.*, coalesce(all_n, 0) AS timings_n, coalesce(distinct_n, 0) AS distinct_timings_n,
       if(declared_total IS NULL, NULL, greatest(declared_total - coalesce(distinct_n, 0), 0)) AS missing_n
FROM page_counts LEFT JOIN timing_counts USING (series_id, year, round)
