WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector, len(embedding) AS dimensions
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), compared AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable a JOIN usable b USING (label, dimensions)
), links AS MATERIALIZED (
    SELECT vec_id, other FROM compared WHERE vec_id <> other AND cosine >= 0.93
), reached (vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
