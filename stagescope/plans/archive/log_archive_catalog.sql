select log_path,
    min(run_id) as run_id,
    if(bool_or(file_path = log_path), 'single', 'rolling') as layout,
    count(*) filter (is_event_file) as event_files,
    count(*) filter (not is_event_file) as ignored_files,
    coalesce(sum(octet_length(file_bytes)) filter (is_event_file), 0)::bigint as stored_bytes,
    coalesce(string_agg(distinct codec, ',' order by codec) filter (is_event_file), '') as codecs,
    case
        when event_files = 0 then 'no_event_files'
        when bool_or(is_event_file and codec in ('lz4', 'snappy')) then 'unsupported_codec'
        else 'ok'
    end as verdict
from (
    select *,
        string_split(file_path, '/') as segments,
        array_to_string(segments[:2], '/') as log_path,
        len(segments) <= 2 or (len(segments) = 3 and starts_with(segments[3], 'events_')) as is_event_file,
        case lower(regexp_extract(segments[-1], '\.[^.]*$'))
            when '.gz' then 'gzip' when '.zst' then 'zstd' when '.zstd' then 'zstd'
            when '.lz4' then 'lz4' when '.snappy' then 'snappy' else 'plain'
        end as codec
    from log_files
)
group by log_path
