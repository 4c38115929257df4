-- uses: measured_runs, noted_settings
with sides as (select run_id, unnest([run_id, baseline_run_id]) as owner from measured_runs),
unequal as (
    select run_id
    from sides join (select * rename (run_id as owner) from run_results) using (owner)
    group by run_id, fact_id, join_key, fact_value, dim_value
    having sum(if(owner = run_id, 1, -1)) <> 0
),
changed as (
    select run_id
    from sides join noted_settings using (owner)
    group by run_id, setting_name
    having max(cleaned) filter (owner = run_id) is distinct from max(cleaned) filter (owner <> run_id)
)
select r.run_id, r.experiment_id, r.baseline_run_id, r.workload, r.run_mode,
    b.max_to_median as time_ratio_before,
    r.max_to_median as time_ratio_after,
    case
        when b.wall_time_seconds > 0 and isfinite(b.wall_time_seconds)
            and r.wall_time_seconds > 0 and isfinite(r.wall_time_seconds)
        then b.wall_time_seconds / r.wall_time_seconds
    end as speedup,
    case
        when r.result_saved and b.result_saved and r.run_id in (from unequal) then 'result_changed'
        when b.stage_id is null or r.stage_id is null then 'no_evidence'
        when b.codes not like '%DATA_SKEW%' then 'no_skew_to_fix'
        when r.codes like '%DATA_SKEW%' then 'skew_remains'
        when speedup is null then 'balanced_untimed'
        else if(speedup > 1, 'fixed', 'balanced_without_gain')
    end as conclusion,
    concat_ws(
        ',',
        if(speedup is null, 'not_timed', null),
        if(r.result_saved and b.result_saved, null, 'result_unchecked'),
        if(
            r.run_settings is not null and b.run_settings is not null
                and r.run_id in (select run_id from changed group by run_id having count(*) > 1),
            'several_settings_changed',
            null
        )
    ) as uncertainties
from measured_runs r join measured_runs b on b.run_id = r.baseline_run_id
where r.run_mode in ('aqe', 'salted')
