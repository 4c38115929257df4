-- uses: sound_events
select log_id, file_name, line_no, kind as event_kind, stage_id, stage_attempt_id,
    if(is_stage_event, event ->> '/Stage Info/Stage Name', null) as stage_name,
    if(is_stage_event, event ->> '/Stage Info/Failure Reason', null) as failure_reason,
    if(is_task_end, task_id, null) as task_id,
    if(is_task_end, task_index, null) as task_index,
    if(is_task_end, end_reason, null) as end_reason,
    if(is_task_end, event ->> '/Task Metrics/Executor Run Time', null)::bigint as executor_run_time_ms
from sound_events
where is_stage_event or is_task_end
