-- The scheduled races whose input is missing or unusable, per feed.
-- uses: race_calendar, laps_with_gaps, checked_pages, flatten_lap_pages
WITH inputs AS (
    SELECT series_id, year, round, 'fastf1' AS dataset, if(is_valid AND lacks_key, row_id, NULL) AS fault_id,
           'bad_key' AS code
    FROM laps_with_gaps
    UNION ALL
    SELECT series_id, year, round, 'ergast', page_id, 'bad_page' FROM checked_pages WHERE is_bad
    UNION ALL
    SELECT series_id, year, round, 'ergast', NULL, 'bad_page' FROM flatten_lap_pages
)
SELECT series_id, year, round, event, dataset, coalesce(max(code), 'no_input') AS error,
       count(fault_id) AS faults_n, min(fault_id) AS first_fault_id
FROM (SELECT *, unnest(['fastf1', 'ergast']) AS dataset FROM race_calendar)
LEFT JOIN inputs USING (series_id, year, round, dataset)
GROUP BY series_id, year, round, event, dataset
HAVING count(code) = 0 OR count(fault_id) > 0
