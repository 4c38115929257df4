-- uses: sound_events
select log_id, execution_id,
    count(*) as description_count,
    arg_min(kinds, line_number) as first_joins,
    arg_max(kinds, line_number) as final_joins,
    arg_min(description, line_number) <> arg_max(description, line_number) as description_changed,
    contains(arg_max(description, line_number), 'skew=true') as skew_divided
from (
    select log_id, line_number,
        (event ->> '/executionId')::bigint as execution_id,
        event ->> '/physicalPlanDescription' as description,
        coalesce(array_to_string(list_sort(list_distinct(
            [word for word in regexp_extract_all(description, '[A-Za-z]+') if word like '%Join']
        )), ','), '') as kinds
    from sound_events
    where usable
        and (kind like '%SparkListenerSQLExecutionStart' or kind like '%SparkListenerSQLAdaptiveExecutionUpdate')
)
where execution_id is not null and description is not null
group by all
