-- uses: sound_events
select run_id, run_mode,
    translate(trim(environment ->> '/Spark Properties/spark.sql.adaptive.enabled', ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as adaptive_value,
    translate(trim(environment ->> '/Spark Properties/spark.sql.autoBroadcastJoinThreshold', ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as broadcast_value,
    case
        when environment is null then 'not_logged'
        when coalesce(broadcast_value, '') <> '-1' then 'broadcast_allowed'
        when coalesce(adaptive_value, '') <> if(run_mode = 'aqe', 'true', 'false') then 'adaptive_wrong'
        else 'controlled'
    end as verdict
from job_runs
left join (
    select log_id, arg_max(event, line_number) as environment
    from sound_events
    where kind = 'SparkListenerEnvironmentUpdate'
    group by log_id
) using (log_id)
where capture = 'lines'
