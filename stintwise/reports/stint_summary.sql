-- Span, compound and pace of each stint.
-- uses: valid_laps
WITH latest AS (
    SELECT * REPLACE (upper(trim(compound, ' ')) AS compound)
    FROM timing_laps LEFT JOIN (SELECT row_id, lap_time_s FROM valid_laps) USING (row_id)
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL AND stint IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY series_id, year, round, driver, lap_number)
), counted AS (
    SELECT *, count(compound) OVER (PARTITION BY series_id, year, round, driver, stint, compound) AS uses_n,
           median(lap_time_s) OVER (PARTITION BY series_id, year, round, driver, stint) AS centre
    FROM latest
)
SELECT series_id, year, round, driver, stint, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       count(*) AS laps_n, first(compound ORDER BY uses_n DESC, compound) AS compound,
       count(lap_time_s) AS valid_laps_n, median(lap_time_s) AS median_s,
       round(median(abs(lap_time_s - centre)), 6) AS mad_s
FROM counted
GROUP BY ALL
