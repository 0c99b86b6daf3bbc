-- The schedule that counts for each season.
-- uses: refresh_saved_schedules
SELECT * EXCLUDE (origin) FROM refresh_saved_schedules
