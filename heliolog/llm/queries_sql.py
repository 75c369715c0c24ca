"""Brute-force reference implementations of the deduplication jobs in DuckDB SQL."""

REMOVE_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source, place, line,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS pieces FROM documents WHERE text <> '')
    )
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS removed
    FROM lines
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS cleaned
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, coalesce(cleaned, text) AS text, coalesce(n_lines, 0)::INTEGER AS n_lines,
       coalesce(n_lines_removed, 0)::INTEGER AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY content)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n : n + 4], ' ')
                                    FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
