-- The rules on one row per line and per window of words, comparing the lines themselves and not their hashes.
with docs as materialized (
    select row_number() over () as doc, doc_id, source, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words
    from (select doc_id, source, coalesce(text, '') as body from documents)
),
lines as (
    select doc, source, place, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) as line_words,
        regexp_replace(regexp_replace(lower(line), '[\p{P}\p{Z}\x09\x0B-\x0D]+', '', 'g'), '[0-9]+', '0', 'g') as bare
    from (
        select doc, source, unnest(parts) as line, generate_subscripts(parts, 1) as place
        from (select doc, source, string_split(body, chr(10)) as parts from docs))
),
distinct_docs as (
    select distinct source, list(bare order by place) filter (bare != '') as bares
    from (select doc, source, bare, min(place) as place from lines group by all)
    group by doc, source
),
boilerplate as (
    select source, bare
    from (select source, unnest(bares) as bare from distinct_docs)
    group by source, bare
    having count(*) > 5
),
line_facts as (
    select doc,
        count(*) filter (line_words > 0) - count(distinct line) filter (line_words > 0) as n_dup_lines,
        count(boilerplate.bare) as n_removed_lines,
        sum(if(boilerplate.bare is null, 0, line_words))::bigint as n_removed_words
    from lines
    left join boilerplate on boilerplate.source is not distinct from lines.source and boilerplate.bare = lines.bare
    group by doc
),
windows as (
    select doc, place, word || ' ' || lead(word) over in_text || ' ' || lead(word, 2) over in_text as three_words
    from (select doc, unnest(words) as word, generate_subscripts(words, 1) as place from docs)
    window in_text as (partition by doc order by place)
),
repeats as (
    select doc, len(list_distinct(flatten(list([place, place + 1, place + 2])))) as repeated
    from (select * from windows qualify count(three_words) over (partition by doc, three_words) > 1)
    group by doc
)
select
    doc_id,
    len(words) as n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) as word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
    n_dup_lines,
    coalesce(repeated, 0) as n_repeat_words,
    n_words < 50 or 2 * n_repeat_words > n_words as base_failed,
    not base_failed and 2 * n_removed_words <= n_words and n_words - n_removed_words >= 50 as kept,
    n_removed_lines,
    n_removed_words
from docs
join line_facts using (doc)
left join repeats using (doc)
