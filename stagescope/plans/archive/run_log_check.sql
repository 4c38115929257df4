-- uses: log_archive_catalog
with logs as (
    select 'files' as capture, log_path as log_name, run_id::varchar as claimed_as from log_archive_catalog
    union select 'lines', log_id, log_id from log_lines
    union select 'records', log_id, log_id from task_records
),
runs as (select run_id, capture, if(capture = 'files', run_id::varchar, log_id) as claimed_as from job_runs)
select run_id, capture,
    if(count(logs.log_name) = 1, min(logs.log_name), null) as log_name,
    count(logs.log_name) as log_count,
    ['no_log', 'ok', 'many_logs'][least(log_count, 2) + 1] as verdict
from runs left join logs using (capture, claimed_as)
group by run_id, capture
union all
select null, capture, log_name, 1, 'unclaimed' from logs anti join runs using (capture, claimed_as)
