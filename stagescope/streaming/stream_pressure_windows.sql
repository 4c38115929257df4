-- uses: tasks
select *, gc_share >= 0.2::double or spill_share >= 0.1::double as under_pressure
from (
    select host_name, window_start,
        count(*) as task_count,
        coalesce(sum(jvm_gc_time_ms) / nullif(sum(executor_run_time_ms), 0), 0) as gc_share,
        coalesce(sum(spill_memory_bytes + spill_disk_bytes) / nullif(sum(input_bytes + shuffle_read_bytes), 0), 0)
            as spill_share
    from (
        select *, unnest([latest_start, latest_start - interval 5 minutes]) as window_start
        from (
            select *, time_bucket(interval 5 minutes, launched_at + to_microseconds(1000 * duration_ms)) as latest_start
            from tasks
            where host_name is not null and launched_at is not null
        )
    )
    group by all
)
