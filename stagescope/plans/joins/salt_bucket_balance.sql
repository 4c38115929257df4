-- uses: fact_key_shares
select b.join_key, b.salt, count(fact_id) as fact_rows, 16 * count(fact_id) / any_value(key_rows) as vs_uniform
from (select join_key, fact_rows as key_rows, unnest(range(16))::int as salt from fact_key_shares where is_hot) b
left join join_facts f on f.join_key = b.join_key and (fact_id % 16 + 16) % 16 = b.salt
group by all
