-- Facts per non-null key, and whether the key fills one of 32 even shares.
select join_key,
    count(*) as fact_rows,
    (select count(join_key) from join_facts) as keyed_rows,
    32 * count(*) >= (select count(join_key) from join_facts) as is_hot
from join_facts
where join_key is not null
group by join_key
