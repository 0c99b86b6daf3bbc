-- Saved results, with the scheduled races of 2021 to 2024 replaced by newly computed rows.
-- uses: rebuild_comparison, race_calendar, season_features
SELECT *, 'saved' AS origin
FROM rebuild_comparison
ANTI JOIN (
    SELECT *, unnest(['fastf1', 'ergast']) AS dataset FROM race_calendar WHERE year BETWEEN 2021 AND 2024
) USING (series_id, year, round, dataset)
UNION ALL
SELECT *, 'new' FROM season_features WHERE year BETWEEN 2021 AND 2024
