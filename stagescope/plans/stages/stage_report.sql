-- uses: described_stages, diagnose_stages
select log_id, row_number() over (partition by log_id order by stage_id, place) as line_number, stage_id, report_line
from (
    select log_id, stage_id, 0 as place,
        format('Stage {}: {} [{}] ({} tasks)', stage_id, stage_name, stage_status, task_count) as report_line
    from described_stages
    union all
    select log_id, stage_id, coalesce(finding_order, 1),
        coalesce('  ' || code || ' [rank ' || finding_rank || ']', '  no findings')
    from described_stages left join diagnose_stages using (log_id, stage_id)
)
