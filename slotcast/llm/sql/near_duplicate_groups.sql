WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT
        doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        doc_id,
        concat_ws(' ', word, lead(word, 1) OVER doc, lead(word, 2) OVER doc, lead(word, 3) OVER doc)
            AS shingle
    FROM placed
    WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
sharing AS (
    SELECT ours.doc_id, theirs.doc_id AS partner_id, count(*) AS shared
    FROM shingles ours JOIN shingles theirs USING (shingle)
    WHERE ours.doc_id <> theirs.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT sharing.doc_id, partner_id
    FROM sharing
    JOIN sizes ours ON ours.doc_id = sharing.doc_id
    JOIN sizes theirs ON theirs.doc_id = partner_id
    WHERE 100 * shared >= 85 * (ours.n_shingles + theirs.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reachable.doc_id, partner_id FROM reachable JOIN links ON links.doc_id = reached_id
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(reached_id) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
