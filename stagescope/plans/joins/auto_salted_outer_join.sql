-- uses: fact_key_shares
select fact_id, f.join_key, fact_value, dim_value,
    d.join_key is not null as is_matched, coalesce(is_hot, false) as is_hot
from join_facts f
left join join_dims d on d.join_key = f.join_key
left join fact_key_shares k on k.join_key = f.join_key
