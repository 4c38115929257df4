-- uses: chosen_log_tasks as tasks, ingest_log_stages, diagnose_stages
select log_id, stage_id, code, finding_order, stage_attempt_id, stage_name, stage_status, task_count,
    max_to_median, shuffle_vs_uniform, records_vs_uniform, spill_share, slowest_gc_share
from diagnose_stages join ingest_log_stages using (log_id, stage_id, task_count)
