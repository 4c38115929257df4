-- uses: stage_signals
select log_id, stage_id, task_count,
    shuffle_read_bytes as total_bytes, largest_bytes, bytes_share, shuffle_vs_uniform,
    shuffle_read_records as total_records, largest_records, records_share, records_vs_uniform,
    records_vs_uniform >= 2.5 and shuffle_vs_uniform < 2.5 as records_only
from stage_signals
