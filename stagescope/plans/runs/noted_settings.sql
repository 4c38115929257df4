-- The value in force of each setting that a run notes.
select run_id as owner, entry.setting_name,
    translate(trim(entry.setting_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as cleaned
from (select run_id, unnest(run_settings) as entry, generate_subscripts(run_settings, 1) as place from job_runs)
where entry.setting_name is not null
qualify row_number() over (partition by run_id, entry.setting_name order by place desc) = 1
