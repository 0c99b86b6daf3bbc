-- The numbered race events of the default years.
-- uses: scan_schedule
SELECT DISTINCT series_id, year, round_number AS round, event_name AS event
FROM scan_schedule
WHERE year BETWEEN 2020 AND 2025 AND round_number IS NOT NULL
  AND (NOT has_format OR event_format ILIKE '%conventional%' OR event_format ILIKE '%sprint%')
