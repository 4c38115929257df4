-- uses: analyze_shipped_logs
select log_id, stage_id, code, finding_order, stage_attempt_id, stage_status, task_count, max_to_median
from analyze_shipped_logs
