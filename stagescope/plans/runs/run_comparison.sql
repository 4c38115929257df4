-- uses: measured_runs
with metrics as (
    select *,
        unnest([
            'wall_time_seconds', 'max_task_ms', 'median_task_ms', 'max_to_median',
            'shuffle_read_bytes', 'spill_bytes', 'jvm_gc_time_ms'
        ]) as metric_name,
        unnest([
            wall_time_seconds, max_task_ms, median_task_ms, max_to_median,
            shuffle_read_bytes, spill_bytes, jvm_gc_time_ms
        ]) as amount
    from measured_runs
)
select r.run_id, r.metric_name, r.experiment_id, r.baseline_run_id, r.run_mode,
    b.amount as baseline_value,
    r.amount as run_value,
    if(isfinite(b.amount) and isfinite(r.amount) and b.amount <> 0, r.amount / b.amount, null) as ratio,
    coalesce(b.codes, '') as baseline_codes,
    coalesce(r.codes, '') as run_codes
from metrics r join metrics b on b.run_id = r.baseline_run_id and b.metric_name = r.metric_name
where r.run_mode in ('aqe', 'salted')
