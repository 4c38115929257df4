-- The tasks of all stage attempts, with each attempt passing for a stage of its own.
-- uses: ingest_log_tasks
select * replace ([stage_id, stage_attempt_id] as stage_id) from ingest_log_tasks
