-- The latest decided verdict on each stage.
select log_id, stage_id, review_id, verdict
from stage_reviews
where verdict is not null
qualify row_number() over (partition by log_id, stage_id order by reviewed_at desc, review_id desc) = 1
