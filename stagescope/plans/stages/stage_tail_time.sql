-- uses: tasks
select log_id, stage_id,
    count(*) // 2 as timed_tasks,
    max(at_ms) - min(at_ms) as span_ms,
    coalesce(sum(lasts_ms) filter (running >= 1), 0)::bigint as busy_ms,
    coalesce(sum(lasts_ms) filter (running = 1), 0)::bigint as solo_ms,
    max(running)::bigint as peak_tasks
from (
    select *, sum(step) over in_time as running, lead(at_ms) over in_time - at_ms as lasts_ms
    from (
        select log_id, stage_id, unnest([start_ms, start_ms + duration_ms]) as at_ms, unnest([1, -1]) as step
        from (select *, floor(epoch_us(launched_at) * 0.001)::bigint as start_ms from tasks)
        where launched_at is not null and duration_ms > 0
    )
    window in_time as (partition by log_id, stage_id order by at_ms)
)
group by all
