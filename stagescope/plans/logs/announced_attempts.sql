-- The state of each stage attempt after its last stage event, in usable logs and in corrupt ones.
-- uses: sound_events
select log_id, stage_id, stage_attempt_id,
    coalesce(last_submission ->> '/Stage Info/Stage Name', 'stage-' || stage_id) as stage_name,
    case
        when (last_event ->> '$.Event') = 'SparkListenerStageSubmitted' then 'incomplete'
        when coalesce(last_event ->> '/Stage Info/Failure Reason', '') = '' then 'completed'
        else 'failed'
    end as stage_status,
    stage_events,
    if(stage_status = 'failed', last_event ->> '/Stage Info/Failure Reason', null) as failure_reason,
    usable
from (
    select log_id, usable, coalesce(stage_id, -1) as stage_id, coalesce(stage_attempt_id, 0) as stage_attempt_id,
        count(*) as stage_events,
        arg_max(event, line_number) as last_event,
        arg_max(event, line_number) filter (kind = 'SparkListenerStageSubmitted') as last_submission
    from sound_events
    where is_stage_event
    group by all
)
