WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS embedding
    FROM embeddings
    WHERE len(list_filter(embedding, lambda number: isfinite(number))) = len(embedding)
      AND len(list_filter(embedding, lambda number: number <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.embedding) = len(other.embedding)
               THEN list_cosine_similarity(one.embedding, other.embedding) >= 0.98 END
), reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT reached.vec_id, links.partner FROM reached JOIN links ON links.vec_id = reached.target
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(target) AS component_id, min(target) = vec_id AS kept
FROM reached
GROUP BY vec_id
