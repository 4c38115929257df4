-- uses: tasks
select log_id,
    min(launched_at) as first_launch,
    max(launched_at) as last_launch,
    count(*) as task_count,
    count(distinct stage_id) as stage_count,
    max(duration_ms) as max_task_ms,
    sum(spill_memory_bytes + spill_disk_bytes)::bigint as spill_bytes
from (
    select *, count(*) filter (pause_us > 600000000) over (partition by log_id order by launched_at) as burst
    from (
        select *, epoch_us(launched_at) - lag(epoch_us(launched_at)) over (partition by log_id order by launched_at)
            as pause_us
        from tasks
        where launched_at is not null
    )
)
group by log_id, burst
