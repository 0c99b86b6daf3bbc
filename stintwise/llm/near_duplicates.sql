-- uses: document_words
WITH RECURSIVE starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS place
    FROM document_words
    WHERE len(words) > 0
), shingles AS (
    SELECT DISTINCT doc_id,
           translate(array_to_string(words[place:place + 4], ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM starts
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM document_words
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.reached
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
       min(reached) AS component_id
FROM reachable
GROUP BY doc_id
