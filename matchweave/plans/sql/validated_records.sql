select 'match_pages' as feed, source, reason from {{match_records}}
union all
select 'xg_pages', source, reason from {{result_records}}
union all
select 'xg_pages', source, 'unreadable_page' from {{page_data}} where data is null
union all
select 'odds_polls', source,
    case
        when event_id is null then 'missing_event_id'
        when home_team is null or away_team is null then 'missing_team'
        when {{iso_instant}} is null then 'bad_commence_time'
    end
from (select distinct *, commence_time as time_text from odds_polls)
union all
select 'weather_payloads', source, if(count({{iso_instant}}) = 0, 'no_readable_hour', null)
from (select payload_id, source, unnest(list_append(hourly.time, null)) as time_text from weather_payloads)
group by payload_id, source
