-- uses: stage_signals, stage_labels
with labelled as (
    select verdict = 'skew' as positive, shuffled, max_to_median,
        greatest(shuffle_vs_uniform, records_vs_uniform) as vs_uniform
    from stage_signals join stage_labels using (log_id, stage_id)
    where task_count >= 2
),
grid as (
    select time_threshold, unnest([1.5, 2, 2.5, 4, 6])::double as uniform_threshold
    from (select unnest([1.5, 2, 3, 4, 6])::double as time_threshold)
),
counts as (
    select time_threshold, uniform_threshold,
        count(*) filter (positive) as true_positives,
        count(*) filter (not positive) as false_positives,
        (select count(*) from labelled where positive) - count(*) filter (positive) as false_negatives
    from grid left join (from labelled where shuffled)
        on max_to_median >= time_threshold and vs_uniform >= uniform_threshold
    group by time_threshold, uniform_threshold
)
select *,
    coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) as f1_score,
    row_number() over (order by f1_score desc, time_threshold desc, uniform_threshold desc) = 1 as is_best
from counts
