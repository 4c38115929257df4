-- uses: sound_events
with task_events as (
    select *,
        (event ->> '/Task Info/Launch Time')::bigint as launch_ms,
        max(greatest(launch_ms, (event ->> '/Task Info/Finish Time')::bigint)) over (partition by log_id) as clock_ms
    from sound_events
    where is_task_end or kind = 'SparkListenerTaskStart'
)
select log_id, task_id, stage_id, event ->> '/Task Info/Host' as host_name,
    launch_ms, clock_ms - launch_ms as running_ms
from task_events anti join (from task_events where is_task_end) using (log_id, task_id)
where task_id >= 0
qualify row_number() over (partition by log_id, task_id order by line_number desc) = 1
