with recursive runs as (
    select run_id, parent_run_id,
        if(wall_time_seconds > 0 and isfinite(wall_time_seconds), wall_time_seconds, null) as usable_time
    from job_runs
),
chains as (
    select run_id, run_id as member_id, parent_run_id, usable_time, 0 as steps from runs
    union all
    select c.run_id, p.run_id, p.parent_run_id, p.usable_time, steps + 1
    from chains c join runs p on p.run_id = c.parent_run_id and p.run_id < c.member_id
)
select run_id,
    arg_max(member_id, steps) as root_run_id,
    max(steps) as tuning_steps,
    last(usable_time order by steps) / first(usable_time order by steps) as speedup,
    first(member_id order by usable_time, member_id) filter (usable_time is not null) as best_run_id
from chains
group by run_id
