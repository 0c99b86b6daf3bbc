-- Pace-only figures, and one error row per race with a bad page.
-- uses: checked_pages, pace_only_features
SELECT * FROM pace_only_features
UNION ALL BY NAME
SELECT DISTINCT series_id, year, round, 'bad_page' AS error FROM checked_pages WHERE is_bad
