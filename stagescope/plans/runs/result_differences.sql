-- uses: saved_run_pairs
select run_id, baseline_run_id, fact_id, join_key, fact_value, dim_value,
    count(*) filter (owner = baseline_run_id) as baseline_copies,
    count(*) filter (owner = run_id) as run_copies
from (select run_id, baseline_run_id, unnest([run_id, baseline_run_id]) as owner from saved_run_pairs)
join (select * rename (run_id as owner) from run_results) using (owner)
group by run_id, baseline_run_id, fact_id, join_key, fact_value, dim_value
having baseline_copies <> run_copies
