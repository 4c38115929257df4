-- The successful attempt that stands for each task, in usable logs and in corrupt ones.
-- uses: sound_events
select log_id, stage_id, coalesce(stage_attempt_id, 0) as stage_attempt_id, task_index, task_id,
    coalesce((event ->> '/Task Info/Attempt')::bigint, 0) as attempt,
    greatest(
        nullif((event ->> '/Task Info/Finish Time')::bigint, 0)
            - coalesce((event ->> '/Task Info/Launch Time')::bigint, 0),
        0
    ) as duration_ms,
    coalesce((event ->> '/Task Metrics/Shuffle Read Metrics/Remote Bytes Read')::bigint, 0)
        + coalesce((event ->> '/Task Metrics/Shuffle Read Metrics/Local Bytes Read')::bigint, 0) as shuffle_read_bytes,
    coalesce((event ->> '/Task Metrics/Executor Run Time')::bigint, 0) as executor_run_time_ms,
    coalesce((event ->> '/Task Metrics/JVM GC Time')::bigint, 0) as jvm_gc_time_ms,
    coalesce((event ->> '/Task Metrics/Shuffle Write Metrics/Shuffle Bytes Written')::bigint, 0) as shuffle_write_bytes,
    coalesce((event ->> '/Task Metrics/Memory Bytes Spilled')::bigint, 0) as spill_memory_bytes,
    coalesce((event ->> '/Task Metrics/Disk Bytes Spilled')::bigint, 0) as spill_disk_bytes,
    coalesce((event ->> '/Task Metrics/Input Metrics/Bytes Read')::bigint, 0) as input_bytes,
    coalesce((event ->> '/Task Metrics/Input Metrics/Records Read')::bigint, 0) as input_records,
    coalesce((event ->> '/Task Metrics/Shuffle Read Metrics/Total Records Read')::bigint, 0) as shuffle_read_records,
    line_number, usable
from sound_events e
where is_task_end and failure is null
qualify row_number() over (
    partition by log_id, stage_id, coalesce(e.stage_attempt_id, 0), task_index order by attempt desc, line_number desc
) = 1
