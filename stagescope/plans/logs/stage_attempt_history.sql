-- uses: announced_attempts, ingest_log_tasks
select *,
    eligible and row_number() over (
        partition by log_id, stage_id
        order by eligible desc, stage_status = 'completed' desc, stage_status = 'incomplete' desc, stage_attempt_id desc
    ) = 1 as chosen
from (
    select log_id, stage_id, stage_attempt_id,
        coalesce(a.stage_name, 'stage-' || stage_id) as stage_name,
        coalesce(a.stage_status, 'incomplete') as stage_status,
        coalesce(t.tasks, 0) as task_count,
        coalesce(a.stage_events, 0) as stage_events,
        failure_reason,
        t.tasks is not null or a.stage_status = 'incomplete' as eligible
    from (from announced_attempts where usable) a
    full join (select log_id, stage_id, stage_attempt_id, count(*) as tasks from ingest_log_tasks group by all) t
        using (log_id, stage_id, stage_attempt_id)
)
