WITH RECURSIVE usable AS (
    SELECT vec_id, label, [coalesce(x::DOUBLE, 0) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable AS a JOIN usable AS b USING (label)
    WHERE one <> other AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reach (vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON one = reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id,
    vec_id = component_id AS kept
FROM reach
GROUP BY vec_id
