-- uses: stage_signals
select log_id, stage_id, task_count, median_task_ms, p95_task_ms, max_task_ms, max_to_median from stage_signals
