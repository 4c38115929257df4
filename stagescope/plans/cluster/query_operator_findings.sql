-- uses: cluster_lines as log_lines, analyze_shipped_logs
with recursive tree as (
    select log_id, (event ->> '/executionId')::bigint as execution_id, []::bigint[] as route,
        arg_max(event -> '/sparkPlanInfo', line_number) as node
    from sound_events
    where usable and execution_id is not null and json_type(event, '/sparkPlanInfo') = 'OBJECT'
        and regexp_matches(kind, 'SparkListenerSQL(ExecutionStart|AdaptiveExecutionUpdate)$')
    group by 1, 2
    union all
    select log_id, execution_id, list_append(route, place), child
    from (
        select *, unnest(children) as child, generate_subscripts(children, 1) as place
        from (select *, json_extract(node, '$.children[*]') as children from tree)
    )
    where json_type(child) = 'OBJECT'
),
nodes as materialized (
    select *, row_number() over (partition by log_id, execution_id order by route) as node_no from tree
),
metrics as (
    select log_id, execution_id, node_no, (metric ->> '/accumulatorId')::bigint as id,
        bool_or((metric ->> '/name') = 'number of output rows') as counts_rows
    from (select *, unnest(json_extract(node, '$.metrics[*]')) as metric from nodes)
    group by all
),
updates as (
    select log_id, stage_id, line_number, (entry ->> '/ID')::bigint as id,
        try_cast(regexp_extract(entry ->> '/Update', '^[0-9]{1,18}$') as bigint) as amount
    from (
        select log_id, stage_id, line_number, unnest(json_extract(event, '$."Task Info".Accumulables[*]')) as entry
        from (from kept_task_attempts semi join tasks using (log_id, stage_id, stage_attempt_id, task_index))
        join sound_events using (log_id, stage_id, line_number)
    )
),
measured as (
    select log_id, execution_id, node_no, count(*) as task_count, count(distinct stage_id) as stage_count,
        sum(task_rows)::bigint as output_rows, max(task_rows)::bigint as largest_task_rows,
        concat_ws(',', if(bool_or(has_skew), 'DATA_SKEW', null), if(bool_or(has_gc), 'GC_PRESSURE', null),
            if(bool_or(has_spill), 'SPILL_PRESSURE', null)) as codes
    from (
        select log_id, execution_id, node_no, stage_id, line_number, sum(amount) filter (counts_rows) as task_rows
        from metrics join updates using (log_id, id)
        group by all
    )
    join stage_signals using (log_id, stage_id)
    group by all
)
select n.log_id, n.execution_id, n.node_no, p.node_no as parent_no, n.node ->> '/nodeName' as node_name,
    coalesce(task_count, 0) as task_count, coalesce(stage_count, 0) as stage_count, output_rows, largest_task_rows,
    coalesce(codes, '') as codes
from nodes n
left join measured using (log_id, execution_id, node_no)
left join nodes p on p.log_id = n.log_id and p.execution_id = n.execution_id
    and p.route = n.route[:-2] and p.node_no < n.node_no
