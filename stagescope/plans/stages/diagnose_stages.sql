-- uses: stage_signals
select log_id, stage_id, code,
    if(code = 'DATA_SKEW', 1, 2) as finding_rank,
    row_number() over (partition by log_id, stage_id order by finding_rank, code)::int as finding_order,
    task_count, max_to_median, shuffle_vs_uniform, records_vs_uniform, spill_share, slowest_gc_share
from (select *, unnest(string_split(codes, ',')) as code from stage_signals where codes <> '')
