"""Independent DuckDB reference queries that tests use to validate the corpus query results.

The queries evaluate every shingle or window without hashing or prefiltering, so they are only suitable for a small
corpus. They assume that `doc_id` is unique and non-null.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _build_ngrams_sql(table: str, key: str, token_pattern: str, n: int) -> str:
    """Build SQL for each 1-based word position (`place`), its text's `n_words` and its `run` of up to `n` words."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER onward" for offset in range(1, n)
    )
    words_expr = f"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{token_pattern}')"
    return f"""
    SELECT {key}, place, n_words, concat_ws(' ', word, {lead_exprs}) AS run
    FROM (
        SELECT {key}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT {key}, {words_expr} AS words FROM {table})
    )
    WINDOW onward AS (PARTITION BY {key} ORDER BY place)
"""


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE runs AS ({_build_ngrams_sql("documents", "doc_id", _WHITESPACE_TOKEN_PATTERN, 5)}
), shingles AS (
    SELECT DISTINCT doc_id, run FROM runs WHERE place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

# Bytes are encoded as hex digit pairs. Each window is sliced from two adjacent window-sized chunks.
REPEATED_PASSAGES_SQL = """
WITH chunks AS (
    SELECT doc_id, unnest(parts) AS chunk, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '.{1,200}') AS parts FROM documents)
), pairs AS (
    SELECT *, concat(chunk, lead(chunk) OVER (PARTITION BY doc_id ORDER BY number)) AS pair FROM chunks
), places AS (
    SELECT doc_id, 100 * number + step AS place, substring(pair, 2 * step + 1, 200) AS ahead
    FROM (SELECT *, unnest(range(length(chunk) // 2)) AS step FROM pairs)
), judged AS (
    SELECT doc_id, place, left(ahead, 2) AS digits,
        length(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS is_copy
    FROM places
), covered AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS is_removed FROM judged
), spans AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed, count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH runs AS ({_build_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_TOKEN_PATTERN, 10)}
), item_runs AS ({_build_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC_TOKEN_PATTERN, 10)}
), item_windows AS (
    SELECT CAST(item_id AS varchar) AS item, run, least(n_words, 10) AS width
    FROM item_runs WHERE place <= greatest(n_words - 9, 1)
), stretches AS (
    SELECT doc_id, place, width, array_to_string(string_split(run, ' ')[1:width], ' ') AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM runs)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM stretches JOIN item_windows USING (run, width)
), lengths AS (
    SELECT doc_id, count(place) AS n_words FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(hit) > 0 AS contaminated
FROM lengths LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
