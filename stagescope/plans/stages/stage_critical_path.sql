-- uses: stage_parents
with recursive weights as (
    select log_id, stage_id, coalesce(max(duration_ms), 0) as weight_ms
    from stage_records left join task_records using (log_id, stage_id)
    group by all
),
chains as (
    select log_id, stage_id, weight_ms as path_ms from weights
    union
    select p.log_id, p.stage_id, max(c.path_ms + w.weight_ms)
    from chains c
    join stage_parents p on p.log_id = c.log_id and p.parent_stage_id = c.stage_id
    join weights w on w.log_id = p.log_id and w.stage_id = p.stage_id
    group by p.log_id, p.stage_id
),
paths as (select log_id, stage_id, max(path_ms) as path_ms from chains group by all),
critical as (
    select p.log_id, p.stage_id, first(parent_stage_id order by path_ms desc, parent_stage_id) as critical_parent_id
    from stage_parents p join paths on paths.log_id = p.log_id and paths.stage_id = p.parent_stage_id
    group by all
),
depths as (
    select log_id, stage_id, 1 as path_stages from weights anti join critical using (log_id, stage_id)
    union all
    select c.log_id, c.stage_id, path_stages + 1
    from depths d join critical c on c.log_id = d.log_id and c.critical_parent_id = d.stage_id
),
on_path as (
    select log_id, first(stage_id order by path_ms desc, stage_id) as stage_id from paths group by log_id
    union all
    select log_id, critical_parent_id from on_path join critical using (log_id, stage_id)
)
select log_id, stage_id, weight_ms, critical_parent_id, path_ms, path_stages, marked is not null as on_critical_path
from weights
join paths using (log_id, stage_id)
join depths using (log_id, stage_id)
left join critical using (log_id, stage_id)
left join (select *, true as marked from on_path) using (log_id, stage_id)
