-- uses: chosen_log_tasks as tasks, ingest_log_stages, stage_signals
select log_id, unnest(if(found = [], ['NONE'], found)) as code, stage_id,
    unnest(if(found = [], [0], generate_series(1, len(found))))::int as finding_order,
    stage_name, stage_status, task_count, if(task_count >= 2, max_to_median, null) as max_to_median
from (
    select log_id, stage_id, stage_name, stage_status, task_count, max_to_median,
        list_filter([
            if(task_count >= 2 and shuffled and max_to_median >= 2
                and (shuffle_vs_uniform >= 2 or records_vs_uniform >= 2.5), 'DATA_SKEW', null),
            if(has_gc, 'GC_PRESSURE', null),
            if(has_spill, 'SPILL_PRESSURE', null)
        ], lambda code: code is not null) as found
    from ingest_log_stages left join stage_signals using (log_id, stage_id, task_count)
    where stage_id = 2
)
