-- uses: saved_run_pairs, result_differences
select *, left_only + right_only = 0 as results_equal
from (
    select *,
        (select count(*) from run_results where run_id = p.baseline_run_id) as baseline_rows,
        (select count(*) from run_results where run_id = p.run_id) as run_rows,
        (run_id in (select run_id from result_differences where baseline_copies > run_copies))::int as left_only,
        (run_id in (select run_id from result_differences where baseline_copies < run_copies))::int as right_only
    from saved_run_pairs p
)
