-- The tasks of each stage's chosen attempt.
-- uses: stage_attempt_history, ingest_log_tasks
from ingest_log_tasks semi join (from stage_attempt_history where chosen) using (log_id, stage_id, stage_attempt_id)
