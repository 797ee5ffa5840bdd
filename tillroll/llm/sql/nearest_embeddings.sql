WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS attributes
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           coalesce(list_sum(
               [pair[1] * pair[2] FOR pair IN list_zip(query.attributes, candidate.attributes)]
           ), 0)::BIGINT AS score
    FROM quantised AS query JOIN quantised AS candidate ON query.vec_id != candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
