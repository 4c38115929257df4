-- uses: tasks, stage_signals, straggler_tasks
select *, rank() over (order by unexplained_share desc)::int as host_rank
from (
    select t.host_name,
        count(*) as task_count,
        count(distinct log_id) as log_count,
        count(unexplained) as stragglers,
        count(*) filter (unexplained) as unexplained_stragglers,
        unexplained_stragglers / count(*) as unexplained_share
    from tasks t
    semi join (from stage_signals where task_count >= 2) using (log_id, stage_id)
    left join straggler_tasks using (log_id, stage_id, task_id)
    where t.host_name is not null
    group by t.host_name
)
