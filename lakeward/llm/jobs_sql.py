"""Brute-force DuckDB reference queries for the nearest-embeddings and benchmark-overlap jobs."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

_WORDS = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS size
    FROM benchmark
), item_windows AS (
    SELECT item_id, size,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items
    WHERE size > 0
), doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM doc_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       item_ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
