WITH RECURSIVE texts AS (SELECT doc_id, words FROM {{lower_words}}),
sets AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN sets USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
    FROM sets a JOIN sets b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reach AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, dst FROM reach JOIN links ON src = other)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE src = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
