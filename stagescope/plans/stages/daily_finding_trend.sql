-- uses: stage_signals
with days as (
    select timezone('UTC', submitted_at)::date as stage_date,
        count(*) as stage_count,
        count(*) filter (has_skew) as skew_stages,
        count(*) filter (has_gc) as gc_stages,
        count(*) filter (has_spill) as spill_stages
    from (select distinct * from stage_records) join stage_signals using (log_id, stage_id)
    where task_count >= 2 and submitted_at is not null
    group by all
)
select *,
    (select sum(skew_stages) / sum(stage_count) from days where stage_date between d.stage_date - 6 and d.stage_date)
        as skew_share_7d
from days d
