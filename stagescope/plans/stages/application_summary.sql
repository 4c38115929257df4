-- uses: stage_signals
select log_id,
    count(*) as stage_count,
    sum(task_count)::bigint as task_count,
    sum(executor_run_time_ms)::bigint as executor_run_time_ms,
    sum(input_bytes)::bigint as input_bytes,
    sum(input_records)::bigint as input_records,
    sum(shuffle_read_bytes)::bigint as shuffle_read_bytes,
    sum(shuffle_write_bytes)::bigint as shuffle_write_bytes,
    sum(spill_bytes)::bigint as spill_bytes,
    coalesce(sum(shuffle_write_bytes) / nullif(sum(input_bytes), 0), 0) as shuffle_per_input,
    coalesce(sum(jvm_gc_time_ms) / nullif(sum(executor_run_time_ms), 0), 0) as gc_share,
    count(*) filter (codes <> '') as flagged_stages,
    coalesce(sum(max_task_ms - median_task_ms) filter (has_skew), 0) as skew_wait_ms
from stage_signals
group by log_id
