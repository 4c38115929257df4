-- uses: fact_key_shares
select join_key,
    (row_number() over heaviest_first)::int as key_rank,
    fact_rows,
    fact_rows / keyed_rows as fact_share,
    sum(fact_rows) over heaviest_first / keyed_rows as cumulative_share,
    coalesce(matches, 0) as dim_rows,
    fact_rows * dim_rows as joined_rows,
    is_hot
from fact_key_shares left join (select join_key, count(*) as matches from join_dims group by all) using (join_key)
window heaviest_first as (order by fact_rows desc, join_key)
qualify key_rank <= 100
