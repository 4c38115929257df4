-- uses: tasks
select run_id, stage_name, workload, run_mode, ms_per_row,
    (count(*) over earlier)::int as history_runs,
    median(ms_per_row) over earlier as usual_ms_per_row,
    history_runs >= 2 and ms_per_row > 1.5 * usual_ms_per_row as regressed
from (
    select run_id, stage_name, workload, run_mode, started_at, sum(duration_ms) / any_value(input_rows) as ms_per_row
    from job_runs
    join (select distinct * from stage_records) using (log_id)
    join tasks using (log_id, stage_id)
    where capture = 'records' and input_rows > 0
    group by all
)
window earlier as (
    partition by workload, run_mode, stage_name order by started_at, run_id rows between 5 preceding and 1 preceding
)
