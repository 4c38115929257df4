-- uses: measured_runs, stage_signals
select experiment_id, run_mode,
    count(*) as run_count,
    min(s.max_to_median) as low_time_ratio,
    max(s.max_to_median) as high_time_ratio,
    min(bytes_share) as low_bytes_share,
    max(bytes_share) as high_bytes_share,
    min(records_share) as low_records_share,
    max(records_share) as high_records_share,
    high_bytes_share - low_bytes_share <= 0.001::double
        and high_records_share - low_records_share <= 0.001::double as data_stable,
    count(*) filter (has_skew) as skewed_runs,
    skewed_runs in (0, run_count) as verdict_stable
from measured_runs join stage_signals s using (log_id, stage_id)
group by experiment_id, run_mode
having run_count >= 2
