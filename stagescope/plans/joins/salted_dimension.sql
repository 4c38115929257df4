-- uses: fact_key_shares
select join_key, dim_value, unnest(range(if(is_hot, 16, 1)))::int as salt
from join_dims left join fact_key_shares using (join_key)
