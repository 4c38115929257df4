-- uses: stage_signals
select profile_name, log_id, stage_id, code,
    if(by_default and by_profile, 'kept', if(by_profile, 'added', 'dropped')) as effect
from (
    select profile.profile_name, log_id, stage_id,
        unnest(['DATA_SKEW', 'GC_PRESSURE', 'SPILL_PRESSURE']) as code,
        unnest([has_skew, has_gc, has_spill]) as by_default,
        unnest([
            shuffled and max_to_median >= coalesce(profile.max_to_median_ratio, 3)
                and (shuffle_vs_uniform >= coalesce(profile.shuffle_vs_uniform_ratio, 2.5)
                    or records_vs_uniform >= coalesce(profile.records_vs_uniform_ratio, 2.5)),
            slowest_gc_share >= coalesce(profile.gc_share_threshold, 0.2),
            spill_bytes > 0 and spill_share >= coalesce(profile.spill_share_threshold, 0.1)
        ]) as by_profile
    from (select *, unnest((select list(p) from threshold_profiles p)) as profile from stage_signals)
    where task_count >= 2
)
where by_default or by_profile
