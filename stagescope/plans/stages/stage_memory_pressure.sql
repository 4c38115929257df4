-- uses: stage_signals
select log_id, stage_id, spill_bytes, input_bytes + shuffle_read_bytes as read_bytes, spill_share,
    stage_gc_share, worst_gc_share, slowest_task_id, slowest_gc_share
from stage_signals
