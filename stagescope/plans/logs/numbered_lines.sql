-- Every distinct line with its number in the log, and its JSON if it is exactly one object.
select log_id, file_name, line_no, line_text,
    row_number() over (
        partition by log_id
        order by coalesce(try_cast(regexp_extract(file_name, '^events_([0-9]+)_', 1) as hugeint), 0), file_name, line_no
    ) as line_number,
    body = '' as is_blank,
    case when starts_with(body, '{') and json_valid(body) then body end as event,
    not is_blank and event is null as is_bad
from (
    select distinct log_id, file_name, line_no, line_text,
        regexp_replace(line_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') as body
    from log_lines
)
