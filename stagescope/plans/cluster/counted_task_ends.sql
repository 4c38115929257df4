-- The first report of each task.
-- uses: sound_events
select log_id, stage_id, stage_attempt_id, task_index, line_number, end_reason, failure,
    event ->> '/Task Info/Executor ID' as ran_on,
    event ->> '/Task End Reason/Block Manager Address/Executor ID' as fetched_from,
    (event ->> '/Task Info/Partition ID')::bigint as partition_id,
    (event ->> '/Task Info/Launch Time')::bigint as launch_ms,
    (event ->> '/Task Info/Finish Time')::bigint as finish_ms,
    greatest(nullif(finish_ms, 0) - coalesce(launch_ms, 0), 0) as duration_ms
from sound_events
where usable and is_task_end and failure is distinct from 'invalid_ids'
qualify line_number = min(line_number) over (partition by log_id, task_id)
