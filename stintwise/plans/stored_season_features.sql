-- Where the input is kept makes no difference to the season results.
-- uses: season_features
SELECT * FROM season_features
