-- The records of all readable files, aligned by header name.
-- uses: saved_file_lines, scan_feature_csvs
WITH records AS (
    SELECT series_id, folder, dataset_backfilled,
           map(header, [nullif(fields[i], '') FOR i IN range(1, len(header) + 1)]) AS field,
           map(header, [regexp_extract(field[name], '^ *[+-]?[0-9]+(\.0*)? *$') FOR name IN header]) AS whole
    FROM saved_file_lines JOIN scan_feature_csvs USING (file_id)
    WHERE status = 'read' AND line_number > 1
)
SELECT series_id,
       try_cast(whole['year'] AS INT) AS year,
       field['event'] AS event,
       try_cast(whole['round'] AS INT) AS round,
       if(dataset_backfilled, folder, field['dataset']) AS dataset,
       field['Driver'] AS driver,
       field['Team'] AS team,
       try_cast(whole['valid_laps_n'] AS BIGINT) AS valid_laps_n,
       try_cast(whole['clean_air_laps_n'] AS BIGINT) AS clean_air_laps_n,
       try_cast(field['lap_time_median_s'] AS DOUBLE) AS lap_time_median_s,
       try_cast(field['clean_air_lap_time_median_s'] AS DOUBLE) AS clean_air_lap_time_median_s,
       try_cast(field['clean_air_lap_time_p25_s'] AS DOUBLE) AS clean_air_lap_time_p25_s,
       try_cast(field['clean_air_best5_median_s'] AS DOUBLE) AS clean_air_best5_median_s,
       try_cast(field['clean_gap_s'] AS DOUBLE) AS clean_gap_s,
       try_cast(field['lap_time_p25_s'] AS DOUBLE) AS lap_time_p25_s,
       try_cast(field['best5_median_s'] AS DOUBLE) AS best5_median_s,
       field['error'] AS error
FROM records
