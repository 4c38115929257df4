-- uses: tasks, stage_signals
select log_id, stage_id, slowest_task_id, most_bytes_task_id, most_records_task_id,
    coalesce(slowest_task_id = most_bytes_task_id or slowest_task_id = most_records_task_id, false) as aligned,
    has_skew as skew_found
from stage_signals
join (
    select log_id, stage_id,
        first(task_id order by shuffle_read_bytes desc, task_id) filter (shuffle_read_bytes > 0) as most_bytes_task_id,
        first(task_id order by shuffle_read_records desc, task_id) filter (shuffle_read_records > 0)
            as most_records_task_id
    from tasks
    group by all
) using (log_id, stage_id)
where task_count >= 2
