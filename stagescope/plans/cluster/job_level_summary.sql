-- uses: cluster_lines as log_lines, analyze_shipped_logs
with job_events as (
    select log_id, kind, (event ->> '/Job ID')::bigint as job_id,
        arg_min(event, line_number) as earliest, arg_max(event, line_number) as latest
    from sound_events
    where usable and job_id is not null
    group by all
),
jobs as (
    select log_id, job_id,
        try_cast(regexp_extract(earliest ->> '/Properties/spark.sql.execution.id', '^[0-9]{1,18}$') as bigint)
            as execution_id,
        (earliest ->> '/Submission Time')::bigint as submitted_ms,
        list_distinct(coalesce((earliest -> '/Stage IDs')::bigint[], [])) as listed
    from job_events
    where kind = 'SparkListenerJobStart'
),
executions as (
    select log_id, (event ->> '/executionId')::bigint as execution_id,
        arg_min(event, line_number) ->> '/description' as description
    from sound_events
    where ends_with(kind, 'SparkListenerSQLExecutionStart')
    group by 1, 2
),
owned as (
    select log_id, job_id, stage_id, s.task_count, s.total_duration_ms, has_skew, has_gc, has_spill
    from (select log_id, stage_id, min(job_id) as job_id from jobs, unnest(listed) ids(stage_id) group by all)
    join ingest_log_stages s using (log_id, stage_id)
    left join stage_signals using (log_id, stage_id)
)
select log_id, job_id, execution_id, description,
    case when latest is null then 'incomplete'
        when (latest ->> '/Job Result/Result') = 'JobSucceeded' then 'succeeded' else 'failed' end as job_status,
    if(completed_ms < submitted_ms, 0, completed_ms - submitted_ms) as elapsed_ms,
    len(listed) as listed_stages,
    count(stage_id) as stage_count,
    coalesce(sum(task_count), 0)::bigint as task_count,
    coalesce(sum(total_duration_ms), 0)::bigint as total_duration_ms,
    count(*) filter (has_skew) as skew_stages,
    count(*) filter (has_gc) as gc_stages,
    count(*) filter (has_spill) as spill_stages
from jobs
left join executions using (log_id, execution_id)
left join (
    select *, (latest ->> '/Completion Time')::bigint as completed_ms from job_events where kind = 'SparkListenerJobEnd'
) using (log_id, job_id)
left join owned using (log_id, job_id)
group by 1, 2, 3, 4, 5, 6, 7
