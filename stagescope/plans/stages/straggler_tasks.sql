-- uses: tasks, stage_signals
select log_id, stage_id, task_id, host_name, duration_ms,
    if(median_task_ms = 0, 'infinity'::double, duration_ms / median_task_ms) as times_median,
    greatest(
        t.shuffle_read_bytes / nullif(s.shuffle_read_bytes, 0),
        t.shuffle_read_records / nullif(s.shuffle_read_records, 0),
        0
    ) / (1::double / task_count) >= 2.5 as data_heavy,
    coalesce(t.jvm_gc_time_ms / nullif(t.executor_run_time_ms, 0), 0) >= 0.2::double as gc_heavy,
    spill_memory_bytes + spill_disk_bytes > 0 as spilled,
    not data_heavy and not gc_heavy and not spilled as unexplained
from tasks t join stage_signals s using (log_id, stage_id)
where task_count >= 2 and duration_ms > 0 and duration_ms >= 3 * median_task_ms
