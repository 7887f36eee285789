"""Straightforward DuckDB SQL reference implementations of the exact deduplication queries."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PHRASE_DEDUP = f"""
    WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    phrases AS (
        SELECT *, count(*) OVER w AS size, string_agg(word, ' ') OVER w AS phrase FROM placed
        WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    judged AS (
        SELECT *, size = 13 AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS seen
        FROM phrases),
    kept AS (
        FROM judged
        QUALIFY NOT bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING))
    SELECT doc_id, n_words, n_words - count(word) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
    FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id)
    GROUP BY doc_id, n_words"""

MINHASH_NEAR_DEDUP = f"""
    WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER w AS shingle FROM placed
        WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
        QUALIFY count(*) OVER w = 4 OR place = 1),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY one, other, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS one FROM documents
        UNION
        SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""
