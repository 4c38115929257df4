-- uses: measured_runs, verify_run_results
select r.workload, r.run_mode,
    count(*) as pair_count,
    count(*) filter (b.codes like '%DATA_SKEW%') as skewed_baselines,
    count(*) filter (b.codes like '%DATA_SKEW%' and r.codes not like '%DATA_SKEW%') as skew_removed,
    median(b.wall_time_seconds / nullif(r.wall_time_seconds, 0)) filter (
        b.wall_time_seconds > 0 and isfinite(b.wall_time_seconds)
        and r.wall_time_seconds > 0 and isfinite(r.wall_time_seconds)
    ) as median_speedup,
    count(v.run_id) as checked_runs,
    count(*) filter (not results_equal) as changed_results
from measured_runs r
join measured_runs b on b.run_id = r.baseline_run_id
left join verify_run_results v on v.run_id = r.run_id
where r.run_mode in ('aqe', 'salted')
group by all
