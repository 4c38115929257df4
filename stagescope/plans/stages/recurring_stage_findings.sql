-- uses: stage_signals, diagnose_stages
select stage_name, code,
    count(*) as flagged_stages,
    count(distinct log_id) as flagged_logs,
    named_stages,
    flagged_stages / named_stages as flagged_share,
    first(log_id order by max_task_ms desc, log_id, stage_id) as worst_log_id,
    first(stage_id order by max_task_ms desc, log_id, stage_id) as worst_stage_id
from (
    select log_id, stage_id, stage_name, max_task_ms, count(*) over (partition by stage_name) as named_stages
    from (select distinct * from stage_records) join stage_signals using (log_id, stage_id)
    where task_count >= 2
)
join diagnose_stages using (log_id, stage_id)
group by stage_name, code, named_stages
having flagged_logs >= 2
