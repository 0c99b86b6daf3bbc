-- The non-blank records of each season file as lists of fields, numbered from 1 at the header.
WITH pieces AS (
    SELECT file_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT file_id, string_split(content, chr(10)) AS pieces FROM feature_files
        WHERE folder IN ('fastf1', 'ergast') AND ends_with(file_name, '.csv')
    )
), quoted AS (
    SELECT *, coalesce(sum(len(piece) - len(replace(piece, '"', ''))) OVER earlier, 0) % 2 = 1 AS inside_quotes
    FROM pieces
    WINDOW earlier AS (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), records AS (
    SELECT file_id, start, rtrim(string_agg(piece, chr(10) ORDER BY place), chr(13)) AS line
    FROM (SELECT *, max(if(inside_quotes, 0, place)) OVER (PARTITION BY file_id ORDER BY place) AS start FROM quoted)
    GROUP BY ALL
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY start) AS line_number,
       [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM records
WHERE trim(line) <> ''
