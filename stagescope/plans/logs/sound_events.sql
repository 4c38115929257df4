-- The sound lines of all logs with their ids, and whether their log is fit for analysis.
-- uses: numbered_lines, log_integrity
select log_id, file_name, line_no, line_number, line_text, event,
    verdict <> 'corrupt' as usable,
    event ->> '$.Event' as kind,
    kind in ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted') as is_stage_event,
    kind = 'SparkListenerTaskEnd' as is_task_end,
    coalesce(if(is_stage_event, event ->> '/Stage Info/Stage ID', null), event ->> '/Stage ID')::bigint as stage_id,
    coalesce(
        if(is_stage_event, event ->> '/Stage Info/Stage Attempt ID', null), event ->> '/Stage Attempt ID'
    )::bigint as stage_attempt_id,
    (event ->> '/Task Info/Task ID')::bigint as task_id,
    (event ->> '/Task Info/Index')::bigint as task_index,
    event ->> '/Task End Reason/Reason' as end_reason,
    case
        when least(coalesce(stage_id, -1), coalesce(task_id, -1), coalesce(task_index, -1)) < 0 then 'invalid_ids'
        when (event ->> '/Task Info/Killed') = 'true' then 'killed'
        when (event ->> '/Task Info/Failed') = 'true' or coalesce(end_reason, '') <> 'Success' then 'failed'
    end as failure
from numbered_lines join log_integrity using (log_id)
where event is not null
