-- uses: cluster_lines as log_lines, counted_task_ends, executor_events, analyze_shipped_logs
with successes as (
    select *, lag(ran_on) over same_work as earlier_on, lag(line_number) over same_work as earlier_line
    from counted_task_ends
    where failure is null
    window same_work as (
        partition by log_id, stage_id,
            if(partition_id >= 0, partition_id::text, coalesce(stage_attempt_id, 0) || '/' || task_index)
        order by line_number
    )
),
removals as (from executor_events where not added),
losses as (
    select log_id, ran_on as executor_id, stage_id, 'interrupted' as loss, duration_ms
    from counted_task_ends where end_reason = 'ExecutorLostFailure'
    union all
    select log_id, fetched_from, stage_id, 'fetch', 0 from counted_task_ends where end_reason = 'FetchFailed'
    union all
    select s.log_id, executor_id, stage_id, 'redone', duration_ms
    from successes s join removals r on r.log_id = s.log_id and executor_id = earlier_on
    where r.line_number between earlier_line and s.line_number
)
select log_id, executor_id, any_value(at_ms) as removed_ms, any_value(event ->> '/Removed Reason') as removed_reason,
    count(*) filter (loss = 'interrupted') as interrupted_tasks,
    sum(if(loss = 'interrupted', duration_ms, 0))::bigint as interrupted_ms,
    count(*) filter (loss = 'fetch') as fetch_failures,
    count(*) filter (loss = 'redone') as redone_tasks,
    sum(if(loss = 'redone', duration_ms, 0))::bigint as redone_ms,
    count(distinct stage_id) as affected_stages,
    count(distinct stage_id) filter (has_skew) as skewed_stages
from removals left join losses using (log_id, executor_id) left join stage_signals using (log_id, stage_id)
group by log_id, executor_id
