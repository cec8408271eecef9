-- Every pair that shares a run of five words is compared exactly.
WITH RECURSIVE worded AS (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
shingled AS (
    SELECT doc_id, list_distinct([words[start:start + 4] FOR start IN range(1, greatest(len(words) - 3, 2))]) AS runs
    FROM worded WHERE len(words) > 0
),
postings AS (SELECT doc_id, len(runs) AS size, unnest(runs) AS run FROM shingled),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings one JOIN postings other ON one.run = other.run AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT
    doc_id, min(reached) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links,
    doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id
