with escaped as (
    select page_id, source, fetched_at, league, season, regexp_extract(
        [text for text in scripts if contains(text, 'var datesData')][1], '(?s)var datesData.*?\(''(.*?)''\)', 1
    ) as text
    from {{page_scripts}}
), decoded as (
    select * replace (array_to_string([
        if(starts_with(piece, '\x'), chr(('0x' || piece[3:])::int), piece)
        for piece in regexp_extract_all(text, '\\x[[:xdigit:]]{2}|[^\\]+|\\')
    ], '') as text)
    from escaped
)
select * exclude (text), case when json_valid(text) then if(json_type(text) = 'ARRAY', text, null) end as data
from decoded
