-- uses: analyze_shipped_logs, log_integrity, ingest_log_stages, stage_signals
select log_id,
    case
        when any_value(verdict) = 'corrupt' then 'corrupt_log'
        when count(stage_id) = 0 then 'no_stages'
        when max(s.task_count) = 0 then 'no_successful_tasks'
        when max(s.task_count) < 2 then 'single_task_stages'
        when count(*) filter (s.task_count >= 2 and shuffled) = 0 then 'no_shuffle'
        else 'below_thresholds'
    end as reason,
    count(stage_id) as stage_count,
    coalesce(sum(s.task_count), 0)::bigint as task_count,
    max(max_to_median) filter (s.task_count >= 2) as top_max_to_median
from log_integrity
left join ingest_log_stages s using (log_id)
left join stage_signals using (log_id, stage_id)
where log_id not in (select log_id from analyze_shipped_logs)
group by log_id
