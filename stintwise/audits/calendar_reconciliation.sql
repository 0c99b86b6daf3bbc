-- Each race's names on the calendar and in the race lists.
-- uses: race_calendar, flatten_race_list
WITH scheduled AS (
    SELECT series_id, year, round, min(event) AS event, list(lower(trim(event, ' '))) AS events
    FROM race_calendar GROUP BY ALL
), listed AS (
    SELECT series_id, year, round, min(race_name) AS race_name, list(lower(trim(race_name, ' '))) AS race_names
    FROM flatten_race_list WHERE year BETWEEN 2020 AND 2025 GROUP BY ALL
)
SELECT series_id, year, round, event, race_name,
       CASE WHEN race_names IS NULL THEN 'calendar_only'
            WHEN events IS NULL THEN 'list_only'
            WHEN list_has_any(events, race_names) THEN 'same_name'
            WHEN event IS NULL OR race_name IS NULL THEN 'unnamed'
            ELSE 'other_name' END AS status
FROM scheduled FULL JOIN listed USING (series_id, year, round)
