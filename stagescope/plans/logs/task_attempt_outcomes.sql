-- uses: sound_events, kept_task_attempts, ingest_log_stages
select e.log_id,
    case
        when failure is not null then failure
        when kept.log_id is null then 'superseded'
        when kept.stage_attempt_id <> s.stage_attempt_id then 'discarded_attempt'
        else 'used'
    end as outcome,
    coalesce(end_reason, '') as end_reason,
    count(*) as attempts,
    count(*) filter ((event ->> '/Task Info/Speculative') = 'true') as speculative_attempts,
    coalesce(sum((event ->> '/Task Metrics/Executor Run Time')::bigint), 0)::bigint as executor_run_time_ms
from sound_events e
left join kept_task_attempts kept on kept.log_id = e.log_id and kept.line_number = e.line_number
left join ingest_log_stages s on s.log_id = e.log_id and s.stage_id = e.stage_id
where e.usable and is_task_end
group by all
