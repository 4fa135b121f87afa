"""What some of the queries return, stated plainly in DuckDB's dialect. The tests compare the queries with these."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), item_starts AS (
    SELECT *, least(len(words), 10) AS width, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place
    FROM items WHERE len(words) > 0
), doc_starts AS (
    SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS place
    FROM docs, (SELECT DISTINCT width FROM item_starts)
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + width)) AS word
    FROM (SELECT doc_id, place, width, words[place:place + width - 1] AS run FROM doc_starts)
    JOIN (SELECT item_id, words[place:place + width - 1] AS run FROM item_starts) USING (run)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place, lead(place, 2) OVER later AS last_place,
        [line, lead(line) OVER later, lead(line, 2) OVER later] AS run
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT * FROM windows WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place, true AS gone FROM repeats
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, rebuilt.text
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place FROM docs WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM pairs JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 75 * (one.n_shingles + other.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
