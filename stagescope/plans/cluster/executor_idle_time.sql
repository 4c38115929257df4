-- Each life is cut at every moment in which anything begins or ends in its log, and each slice is looked at alone.
-- uses: cluster_lines as log_lines, counted_task_ends, executor_events, analyze_shipped_logs
with mentioned as (
    select log_id, finish_ms as ms from counted_task_ends
    union select log_id, (event ->> '/Timestamp')::bigint from sound_events
),
lives as (
    select a.log_id, a.executor_id, a.at_ms as added_ms,
        (a.event ->> '/Executor Info/Total Cores')::bigint as total_cores,
        greatest(a.at_ms, coalesce(r.at_ms, (select max(ms) from mentioned m where m.log_id = a.log_id))) as ended_ms
    from (from executor_events where added and at_ms is not null) a
    left join (from executor_events where not added) r using (log_id, executor_id)
),
slices as (
    select log_id, ms, lead(ms) over (partition by log_id order by ms) - ms as width
    from (from mentioned union select log_id, launch_ms from counted_task_ends)
),
running as (
    select s.log_id, ms, list(ran_on) as executors, bool_or(has_skew) as in_skew
    from slices s
    join (from counted_task_ends left join stage_signals using (log_id, stage_id)) t
        on t.log_id = s.log_id and launch_ms <= ms and ms < finish_ms
    group by all
),
lived as (
    select l.*, coalesce(width, 0) as width, in_skew,
        coalesce(len(list_filter(executors, lambda name: name = l.executor_id)), 0) as own_tasks
    from lives l
    left join (from slices left join running using (log_id, ms)) s
        on s.log_id = l.log_id and added_ms <= ms and ms < ended_ms
)
select log_id, executor_id, added_ms, total_cores, ended_ms - added_ms as life_ms,
    sum(width * own_tasks)::bigint as task_ms,
    sum(if(own_tasks = 0, width, 0))::bigint as idle_ms,
    sum(if(own_tasks = 0 and in_skew, width, 0))::bigint as skew_idle_ms,
    if(total_cores > 0 and life_ms > 0, task_ms / (total_cores * life_ms), null) as core_use
from lived
group by log_id, executor_id, added_ms, total_cores, ended_ms
