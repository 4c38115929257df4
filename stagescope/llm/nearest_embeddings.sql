-- Every query scored against every other vector, with nothing pruned.
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings
    where vec_id is not null and len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored as (
    select asked.vec_id as query_id, offered.vec_id, list_inner_product(asked.vector, offered.vector)::bigint as score
    from (select distinct * from vectors where vec_id % 50 = 0) as asked
    join vectors as offered on offered.vec_id != asked.vec_id
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scored
qualify rank <= 5
