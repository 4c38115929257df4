select join_key, count(*) as row_count, sum(id % 17)::bigint as value_sum, join_key as dim_value
from (
    select id, if(id < 4 * n // 5, 0, id % greatest(n // 10, 1)) as join_key
    from (select row_number() over () - 1 as id, count(*) over () as n from join_facts)
)
group by join_key
