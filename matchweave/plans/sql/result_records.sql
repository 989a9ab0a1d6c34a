with entries as (
    select page_id, source, unnest(entries) as e, generate_subscripts(entries, 1)::int - 1 as pos
    from (select *, json_extract(data, '$[*]') as entries from {{page_data}})
), results as (
    select page_id, pos, source,
        e ->> '$.id' as match_source_id,
        e ->> '$.datetime' as time_text,
        e ->> '$.h.id' as home_id,
        coalesce(e ->> '$.h.title', '') as home_name,
        e ->> '$.a.id' as away_id,
        coalesce(e ->> '$.a.title', '') as away_name,
        e ->> '$.xG.h' as home_text,
        e ->> '$.xG.a' as away_text
    from entries
    where (e ->> '$.isResult') = 'true'
)
select *,
    case
        when match_source_id is null then 'missing_id'
        when home_id is null or away_id is null then 'missing_team'
        when played_at is null then 'bad_datetime'
        when not regexp_full_match(home_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            or not regexp_full_match(away_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then 'bad_xg'
    end as reason
from (select *, {{iso_instant}} as played_at from results)
