-- What the records of an archive must say, worked out from the pages without writing any.
with captures as (
    select page_id, strlen(payload) as payload_bytes, sha1(payload) as hex_digest,
        row_number() over copies as place, first_value(page_id) over copies as first_page_id
    from (select page_id, coalesce(html, '') as payload from pages)
    window copies as (partition by payload order by page_id nulls last)
)
select
    page_id,
    payload_bytes,
    -- Ten hexadecimal digits make eight letters of base 32.
    array_to_string(
        list_transform(range(32), lambda letter: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(hex_digest, 1 + letter // 8 * 10, 10))::bigint >> (35 - letter % 8 * 5)) % 32]),
        '') as payload_digest,
    if(place = 1, 'response', 'revisit') as record_type,
    if(place = 1, null, first_page_id) as refers_to
from captures
