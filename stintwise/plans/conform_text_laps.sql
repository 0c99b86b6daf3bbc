-- The text laps that can be typed.
-- uses: checked_text_laps
SELECT * EXCLUDE (is_bad) FROM checked_text_laps WHERE NOT is_bad
