-- uses: stage_signals
select log_id, stage_id, code, unnest(map_keys(fields)) as field_name, unnest(map_values(fields))::double as field_value
from (
    select log_id, stage_id, 'SPILL_PRESSURE' as code, map {
        'spill_bytes': spill_bytes,
        'input_bytes': input_bytes,
        'shuffle_read_bytes': shuffle_read_bytes,
        'spill_share_of_input_plus_shuffle': round_even(spill_share * 1000, 0) / 1000,
        'threshold_spill_share': 0.1
    } as fields
    from stage_signals
    where has_spill
    union all
    select log_id, stage_id, 'GC_PRESSURE', map {
        'jvm_gc_time_ms': jvm_gc_time_ms,
        'executor_run_time_ms': executor_run_time_ms,
        'stage_gc_share_of_run_time': round_even(stage_gc_share * 1000, 0) / 1000,
        'slowest_task_gc_share_of_run_time': round_even(slowest_gc_share * 1000, 0) / 1000,
        'worst_task_gc_share_of_run_time': round_even(worst_gc_share * 1000, 0) / 1000,
        'threshold_gc_share': 0.2
    }
    from stage_signals
    where has_gc
)
