-- uses: tasks
select log_id, stage_id,
    count(*) as reading_tasks,
    count(*) filter (input_bytes < 1048576) as small_tasks,
    sum(input_bytes)::bigint as input_bytes,
    sum(input_records)::bigint as input_records,
    median(input_bytes::double) as median_input_bytes,
    (sum(duration_ms) filter (input_bytes < 1048576))::bigint as small_task_ms
from tasks
where input_bytes > 0
group by log_id, stage_id
having reading_tasks >= 10 and small_tasks > reading_tasks / 2
