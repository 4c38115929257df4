-- uses: numbered_lines
select log_id,
    count(*) as line_count,
    count(*) filter (is_blank) as blank_lines,
    count(*) filter (is_bad) as bad_lines,
    min(line_number) filter (is_bad) as first_bad_line,
    case
        when bad_lines = 0 then 'ok'
        when bad_lines = 1 and first_bad_line = max(line_number) filter (not is_blank) then 'truncated'
        else 'corrupt'
    end as verdict
from numbered_lines
group by log_id
