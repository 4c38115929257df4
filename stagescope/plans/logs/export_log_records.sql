-- uses: sound_events, ingest_log_stages
select log_id, stage_id, stage_attempt_id, stage_name, stage_status,
    if(submitted_ms between 1 and 253402300799999, timezone('UTC', epoch_ms(submitted_ms)), null) as submitted_at,
    if(completed_ms between 1 and 253402300799999, timezone('UTC', epoch_ms(completed_ms)), null) as completed_at
from ingest_log_stages
left join (
    select log_id, coalesce(stage_id, -1) as stage_id, coalesce(stage_attempt_id, 0) as stage_attempt_id,
        arg_max(event ->> '/Stage Info/Submission Time', line_number)::bigint as submitted_ms,
        arg_max(event ->> '/Stage Info/Completion Time', line_number)::bigint as completed_ms
    from sound_events
    where is_stage_event
    group by 1, 2, 3
) using (log_id, stage_id, stage_attempt_id)
