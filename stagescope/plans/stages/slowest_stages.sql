-- uses: stage_signals
select log_id,
    row_number() over (partition by log_id order by elapsed_ms desc, stage_id)::int as slow_rank,
    stage_id, stage_name, elapsed_ms,
    coalesce(elapsed_ms / nullif(sum(elapsed_ms) over (partition by log_id), 0), 0) as time_share,
    coalesce(codes, '') as codes
from (
    select distinct log_id, stage_id, stage_name,
        greatest((epoch_us(completed_at) - epoch_us(submitted_at)) // 1000, 0) as elapsed_ms
    from stage_records
    where submitted_at is not null and completed_at is not null
)
left join stage_signals using (log_id, stage_id)
qualify slow_rank <= 3
