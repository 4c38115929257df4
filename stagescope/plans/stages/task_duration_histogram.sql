-- uses: tasks
select *,
    sum(task_count) over (partition by log_id, stage_id order by band_low_ms)
        / sum(task_count) over (partition by log_id, stage_id) as cumulative_share
from (
    select log_id, stage_id, band_low_ms,
        count(*) as task_count,
        sum(duration_ms)::bigint as total_duration_ms,
        sum(shuffle_read_bytes)::bigint as shuffle_read_bytes,
        sum(shuffle_read_records)::bigint as shuffle_read_records
    from (
        select *,
            coalesce(list_max([1::bigint << n for n in range(63) if 1::bigint << n <= duration_ms]), 0) as band_low_ms
        from tasks
    )
    group by all
)
