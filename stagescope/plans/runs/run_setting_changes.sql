-- uses: noted_settings
with changes as (
    select run_id, setting_name, parent_run_id,
        max(cleaned) filter (owner = parent_run_id) as parent_value,
        max(cleaned) filter (owner = run_id) as run_value
    from (
        select r.run_id, r.parent_run_id, unnest([r.run_id, p.run_id]) as owner
        from job_runs r join job_runs p on p.run_id = r.parent_run_id
        where r.run_settings is not null and p.run_settings is not null
    )
    join noted_settings using (owner)
    group by run_id, setting_name, parent_run_id
    having parent_value is distinct from run_value
)
select *, count(*) over (partition by run_id) as change_count, change_count > 1 as confounded from changes
