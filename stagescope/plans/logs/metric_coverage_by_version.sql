-- uses: sound_events
select coalesce(first_start ->> '/Spark Version', 'unknown') as spark_version,
    split_part(path, '/', -1) as field_name,
    count(*) as task_events,
    count(*) filter ((event ->> path) is null) as missing_events,
    count(*) filter ((event ->> path)::bigint = 0) as zero_events
from (
    select log_id, event, unnest([
        '/Task Info/Launch Time',
        '/Task Info/Finish Time',
        '/Task Metrics/Executor Run Time',
        '/Task Metrics/JVM GC Time',
        '/Task Metrics/Memory Bytes Spilled',
        '/Task Metrics/Disk Bytes Spilled',
        '/Task Metrics/Shuffle Read Metrics/Remote Bytes Read',
        '/Task Metrics/Shuffle Read Metrics/Total Records Read',
        '/Task Metrics/Input Metrics/Bytes Read'
    ]) as path
    from sound_events
    where usable and is_task_end and failure is null
)
left join (
    select log_id, arg_min(event, line_number) as first_start
    from sound_events
    where kind = 'SparkListenerLogStart'
    group by log_id
) using (log_id)
group by all
