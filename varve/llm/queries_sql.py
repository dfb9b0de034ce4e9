"""Brute-force DuckDB queries for the corpus reports that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id::VARCHAR AS item_id, n, unnest(
        [array_to_string(words[i + 1 : i + n], ' ') FOR i IN range(len(words) - n + 1)]
    ) AS phrase
    FROM (SELECT *, least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0)
), runs AS (
    SELECT id, n, unnest(range(len(words) - n + 1)) AS start, unnest(
        [array_to_string(words[i + 1 : i + n], ' ') FOR i IN range(len(words) - n + 1)]
    ) AS phrase
    FROM texts JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + n)) AS place
        FROM runs JOIN windows USING (n, phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
