select feed, source, timezone('UTC', fetched_at)::date as fetch_day,
    count(distinct id) as rows_landed,
    count(*) - count(distinct id) as repeats_dropped,
    min(id) as first_id,
    max(id) as last_id
from (
    select 'match_pages' as feed, page_id as id, source, fetched_at from match_pages
    union all select 'odds_polls', poll_id, source, fetched_at from odds_polls
    union all select 'xg_pages', page_id, source, fetched_at from xg_pages
    union all select 'weather_payloads', payload_id, source, fetched_at from weather_payloads
)
group by all
