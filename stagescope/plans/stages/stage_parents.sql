-- The links that join two exported stages and lead from the lower id to the higher.
select distinct log_id, stage_id, parent_stage_id
from stage_links l
where parent_stage_id < stage_id
    and exists (from stage_records s where s.log_id = l.log_id and s.stage_id = l.stage_id)
    and exists (from stage_records s where s.log_id = l.log_id and s.stage_id = l.parent_stage_id)
