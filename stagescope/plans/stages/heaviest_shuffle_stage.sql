-- uses: stage_signals
select log_id, stage_id, task_count, shuffle_read_bytes, spill_bytes, jvm_gc_time_ms,
    median_task_ms, max_task_ms, max_to_median, codes
from stage_signals
where task_count >= 2 and shuffle_read_bytes > 0
qualify row_number() over (partition by log_id order by shuffle_read_bytes desc, stage_id) = 1
