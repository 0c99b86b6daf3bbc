-- Fresh schedules, and the saved ones of the seasons that have none.
SELECT *, 'fresh' AS origin FROM fresh_schedules
UNION ALL
SELECT *, 'saved' FROM saved_schedules ANTI JOIN fresh_schedules USING (series_id, year)
