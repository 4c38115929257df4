-- The stages of either exported table, with defaults for those that have no record.
-- uses: tasks
select log_id, stage_id,
    coalesce(stage_attempt_id, 0) as stage_attempt_id,
    coalesce(stage_name, 'stage-' || stage_id) as stage_name,
    coalesce(stage_status, 'incomplete') as stage_status,
    count(task_id) as task_count
from (select distinct * from stage_records) full join tasks using (log_id, stage_id)
group by all
