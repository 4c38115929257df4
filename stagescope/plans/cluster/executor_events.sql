-- The first addition and the first removal of each executor.
-- uses: sound_events
select log_id, event ->> '/Executor ID' as executor_id, kind = 'SparkListenerExecutorAdded' as added,
    line_number, event, (event ->> '/Timestamp')::bigint as at_ms
from sound_events
where usable and kind in ('SparkListenerExecutorAdded', 'SparkListenerExecutorRemoved') and executor_id is not null
qualify line_number = min(line_number) over (partition by log_id, executor_id, kind)
