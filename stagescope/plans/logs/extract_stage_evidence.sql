-- uses: sound_events, ingest_log_stages
select log_id, line_number, heaviest.stage_id, line_text
from sound_events e
join (
    from ingest_log_stages
    where task_count >= 2 and shuffle_read_bytes > 0
    qualify row_number() over (partition by log_id order by shuffle_read_bytes desc, stage_id) = 1
) heaviest using (log_id)
where kind = 'SparkListenerLogStart' or ((is_stage_event or is_task_end) and e.stage_id = heaviest.stage_id)
