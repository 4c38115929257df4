-- uses: stage_parents, stage_signals
with recursive waits as (
    select log_id, stage_id, stage_id as cause_id, 0 as hops from stage_signals where has_skew
    union
    select p.log_id, p.stage_id, cause_id, hops + 1
    from waits w join stage_parents p on p.log_id = w.log_id and p.parent_stage_id = w.stage_id
)
select log_id, stage_id,
    count(distinct cause_id) filter (w.hops > 0) as skewed_ancestors,
    first(cause_id order by w.hops, cause_id) filter (w.hops > 0) as nearest_skewed_id,
    min(w.hops) filter (w.hops > 0) as hops,
    bool_or(w.hops = 0) as also_skewed
from waits w
group by log_id, stage_id
having skewed_ancestors > 0
