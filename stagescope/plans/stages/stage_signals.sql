-- Each stage's totals and signals, and the rules that fire at the default thresholds.
-- uses: tasks
select *,
    if(median_task_ms = 0, 'infinity'::double, max_task_ms / median_task_ms) as max_to_median,
    if(shuffle_read_bytes = 0, 0, largest_bytes / shuffle_read_bytes) as bytes_share,
    if(shuffle_read_records = 0, 0, largest_records / shuffle_read_records) as records_share,
    bytes_share / (1::double / task_count) as shuffle_vs_uniform,
    records_share / (1::double / task_count) as records_vs_uniform,
    if(input_bytes + shuffle_read_bytes = 0, 0, spill_bytes / (input_bytes + shuffle_read_bytes)) as spill_share,
    if(executor_run_time_ms = 0, 0, jvm_gc_time_ms / executor_run_time_ms) as stage_gc_share,
    shuffle_read_bytes > 0 or shuffle_read_records > 0 as shuffled,
    task_count >= 2 and shuffled and max_to_median >= 3
        and greatest(shuffle_vs_uniform, records_vs_uniform) >= 2.5 as has_skew,
    task_count >= 2 and slowest_gc_share >= 0.2::double as has_gc,
    task_count >= 2 and spill_bytes > 0 and spill_share >= 0.1::double as has_spill,
    concat_ws(
        ',', if(has_skew, 'DATA_SKEW', null), if(has_gc, 'GC_PRESSURE', null), if(has_spill, 'SPILL_PRESSURE', null)
    ) as codes
from (
    select log_id, stage_id,
        count(*) as task_count,
        sum(duration_ms)::bigint as total_duration_ms,
        median(duration_ms::double) as median_task_ms,
        if(count(*) >= 20, quantile_cont(duration_ms::double, 0.95), null) as p95_task_ms,
        max(duration_ms) as max_task_ms,
        sum(executor_run_time_ms)::bigint as executor_run_time_ms,
        sum(jvm_gc_time_ms)::bigint as jvm_gc_time_ms,
        sum(input_bytes)::bigint as input_bytes,
        sum(input_records)::bigint as input_records,
        sum(shuffle_read_bytes)::bigint as shuffle_read_bytes,
        sum(shuffle_read_records)::bigint as shuffle_read_records,
        sum(shuffle_write_bytes)::bigint as shuffle_write_bytes,
        sum(spill_memory_bytes + spill_disk_bytes)::bigint as spill_bytes,
        max(shuffle_read_bytes) as largest_bytes,
        max(shuffle_read_records) as largest_records,
        max(gc_share) as worst_gc_share,
        first(task_id order by duration_ms desc, task_id) as slowest_task_id,
        first(gc_share order by duration_ms desc, task_id, gc_share desc) as slowest_gc_share
    from (select *, if(executor_run_time_ms = 0, 0, jvm_gc_time_ms / executor_run_time_ms) as gc_share from tasks)
    group by log_id, stage_id
)
