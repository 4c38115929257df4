-- uses: baseline_skewed_join
select
    (select count(*) from join_facts) as fact_rows,
    (select count(*) from join_dims) as dim_rows,
    (select count(*) from join_facts where join_key is null) as null_key_facts,
    (select count(join_key) from join_facts anti join join_dims using (join_key)) as unmatched_facts,
    (select count(join_key) from (select join_key from join_dims group by all having count(*) > 1))
        as repeated_dim_keys,
    (select count(distinct join_key) from join_dims anti join join_facts using (join_key)) as unused_dim_keys,
    (select count(*) from baseline_skewed_join) as joined_rows,
    (select coalesce(max(n), 0) from (select count(*) as n from baseline_skewed_join group by join_key))
        as largest_key_rows
