-- Every exported task once, with missing metrics as 0.
select distinct log_id, stage_id, task_id, host_name, launched_at,
    coalesce(columns(* exclude (log_id, stage_id, task_id, host_name, launched_at)), 0) as '\0'
from task_records
