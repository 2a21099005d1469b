"""DuckDB reference queries for the results in ``queries`` that can be expressed in SQL."""

_FINITE_EMBEDDINGS = """(
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))"""

BEST_MATCHES = f"""
WITH quantized AS (
    SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS weights FROM {_FINITE_EMBEDDINGS}
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.weights, r.weights)::BIGINT AS score
    FROM quantized q JOIN quantized r ON q.vec_id <> r.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS (
    SELECT * FROM {_FINITE_EMBEDDINGS} WHERE list_inner_product(vector, vector) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached r GROUP BY vec_id"""
