-- uses: stage_signals
select *,
    stage_count / sum(stage_count) over () as stage_share,
    coalesce(total_duration_ms / nullif(sum(total_duration_ms) over (), 0), 0) as time_share
from (
    select codes,
        count(*) as stage_count,
        count(distinct log_id) as log_count,
        sum(total_duration_ms)::bigint as total_duration_ms
    from stage_signals
    where task_count >= 2
    group by codes
)
