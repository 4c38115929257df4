-- uses: stage_signals
with links as (select distinct * from stage_links where parent_stage_id < stage_id),
joins as (select log_id, stage_id, list(parent_stage_id) as parents from links group by all having count(*) = 2)
select j.log_id, j.stage_id,
    small.stage_id as small_stage_id, small.shuffle_write_bytes as small_bytes,
    large.stage_id as large_stage_id, large.shuffle_write_bytes as large_bytes,
    own.total_duration_ms,
    (select count(*) - 1 from links l where l.log_id = j.log_id and l.parent_stage_id = large.stage_id)
        as other_readers,
    own.has_skew as skew_found
from joins j
join stage_signals own on own.log_id = j.log_id and own.stage_id = j.stage_id
join stage_signals small on small.log_id = j.log_id and list_contains(j.parents, small.stage_id)
join stage_signals large on large.log_id = j.log_id and list_contains(j.parents, large.stage_id)
where own.shuffle_read_bytes > 0 and small_bytes between 1 and 10485760 and large_bytes > 10485760
