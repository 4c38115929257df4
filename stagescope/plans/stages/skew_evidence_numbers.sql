-- The evidence of every skew finding, without the explanation.
-- uses: stage_signals
select log_id, stage_id, task_count,
    round_even(median_task_ms * 100, 0) / 100 as median_task_ms,
    round_even(p95_task_ms * 100, 0) / 100 as p95_task_ms,
    max_task_ms,
    if(isinf(max_to_median), max_to_median, round_even(max_to_median * 100, 0) / 100) as max_to_median,
    round_even(shuffle_vs_uniform * 100, 0) / 100 as shuffle_vs_uniform,
    round_even(records_vs_uniform * 100, 0) / 100 as records_vs_uniform,
    round_even(bytes_share * 1000, 0) / 1000 as largest_partition_shuffle_share,
    round_even(records_share * 1000, 0) / 1000 as largest_partition_shuffle_record_share,
    round_even(spill_share * 1000, 0) / 1000 as spill_share_of_input_plus_shuffle,
    case
        when s.records_vs_uniform < 2.5 then 'shuffle bytes'
        when s.shuffle_vs_uniform < 2.5 then 'shuffle records'
        else 'shuffle bytes and shuffle records'
    end as signals,
    spill_share >= 0.1::double as spill_elevated
from stage_signals s
where has_skew
