-- uses: described_stages, tasks
select log_id, stage_id, stage_attempt_id, stage_name, stage_status, task_count,
    coalesce(list(task_id order by task_id) filter (task_id is not null), []) as task_ids,
    coalesce(list(duration_ms order by task_id) filter (task_id is not null), []) as durations_ms
from described_stages left join tasks using (log_id, stage_id)
group by all
