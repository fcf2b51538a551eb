"""Reference SQL used as a test oracle for the queries that DuckDB can fully express.

The statements read from views named after the tables in a data directory.
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), onwards AS (
    SELECT kind, id, n_words, place, list(word) OVER (
        PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM (
        SELECT kind, id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
            unnest(words) AS word
        FROM split
    )
), windows AS (
    SELECT id AS item_id, words, len(words) AS size FROM onwards
    WHERE kind = 'item' AND len(words) = least(n_words, 10)
), hits AS (
    SELECT id, item_id, place + unnest(range(sizes.size)) AS place
    FROM onwards
    JOIN (SELECT DISTINCT size FROM windows) sizes ON kind = 'document'
    JOIN windows ON windows.size = sizes.size AND windows.words = onwards.words[:sizes.size]
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE kind = 'document'
"""
