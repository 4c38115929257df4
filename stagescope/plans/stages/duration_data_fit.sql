-- Sums of products are taken in 128-bit integers, so only the last division is inexact.
-- uses: tasks
select log_id, stage_id, measure_name, task_count,
    xy::double / xx::double as ms_per_unit,
    xy::double / nullif(sqrt(xx::double * yy::double), 0) as correlation
from (
    select log_id, stage_id, measure_name,
        count(*) as task_count,
        count(*) * sum(x * y) - sum(x) * sum(y) as xy,
        count(*) * sum(x * x) - sum(x) * sum(x) as xx,
        count(*) * sum(y * y) - sum(y) * sum(y) as yy
    from (
        select log_id, stage_id, duration_ms::hugeint as y,
            unnest(['bytes', 'records']) as measure_name,
            unnest([shuffle_read_bytes, shuffle_read_records])::hugeint as x
        from tasks
    )
    group by all
)
where task_count >= 3 and xx > 0
