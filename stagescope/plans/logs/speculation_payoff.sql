-- uses: sound_events, stage_attempt_history, attempts_as_stages as tasks, stage_signals
with ends as (
    select log_id, stage_id, coalesce(stage_attempt_id, 0) as stage_attempt_id, task_index, line_number, failure,
        coalesce((event ->> '/Task Info/Speculative') = 'true', false) as is_copy,
        coalesce((event ->> '/Task Info/Launch Time')::bigint, 0) as launch_ms,
        nullif((event ->> '/Task Info/Finish Time')::bigint, 0) as finish_ms,
        (event ->> '/Task Metrics/Executor Run Time')::bigint as run_ms
    from sound_events e
    where is_task_end and failure is distinct from 'invalid_ids'
    qualify line_number = min(line_number) over (
        partition by log_id, stage_id, coalesce(e.stage_attempt_id, 0), task_index, task_id
    )
),
races as (
    select log_id, stage_id, stage_attempt_id, task_index,
        first(line_number order by finish_ms nulls last, line_number) filter (failure is null) as winner,
        min(launch_ms) filter (is_copy) as first_copy_ms
    from ends
    group by all
    having bool_or(is_copy)
)
select log_id, stage_id, stage_attempt_id, stage_name,
    coalesce(bool_or(has_skew), false) as skewed,
    count(*) filter (is_copy) as speculative_attempts,
    count(*) filter (is_copy and line_number = winner) as won_attempts,
    coalesce(sum(run_ms) filter (
        line_number is distinct from winner and (is_copy or finish_ms is null or finish_ms > first_copy_ms)
    ), 0)::bigint as wasted_run_time_ms,
    skewed and won_attempts = 0 as futile
from ends
join races using (log_id, stage_id, stage_attempt_id, task_index)
join stage_attempt_history using (log_id, stage_id, stage_attempt_id)
left join (select log_id, s.stage_id[1] as stage_id, s.stage_id[2] as stage_attempt_id, has_skew from stage_signals s)
    using (log_id, stage_id, stage_attempt_id)
group by log_id, stage_id, stage_attempt_id, stage_name
