-- uses: stage_attempt_history, ingest_log_tasks
select log_id, stage_id, stage_attempt_id, stage_name, stage_status, task_count,
    coalesce(sum(duration_ms), 0)::bigint as total_duration_ms,
    coalesce(sum(shuffle_read_bytes), 0)::bigint as shuffle_read_bytes
from stage_attempt_history left join ingest_log_tasks using (log_id, stage_id, stage_attempt_id)
where chosen
group by all
