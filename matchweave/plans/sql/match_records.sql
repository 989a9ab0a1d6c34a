with pages as (
    select distinct *, coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' end, false) as readable
    from match_pages
), elements as (
    select page_id, source, fetched_at, competition_code,
        unnest(matches) as m, generate_subscripts(matches, 1)::int - 1 as pos
    from (select *, json_extract(if(readable, body, '{}'), '$.matches[*]') as matches from pages)
), fields as (
    select page_id, pos, source, fetched_at, competition_code,
        m ->> '$.id' as source_id,
        coalesce(m ->> '$.competition.name', 'Unknown') as competition,
        m ->> '$.season.startDate' as season_start,
        m ->> '$.season.endDate' as season_end,
        m ->> '$.utcDate' as time_text,
        m ->> '$.status' as status_code,
        m ->> '$.homeTeam.id' as home_team_source_id,
        m ->> '$.awayTeam.id' as away_team_source_id,
        m ->> '$.homeTeam.name' as home_name,
        m ->> '$.awayTeam.name' as away_name,
        m ->> '$.homeTeam.shortName' as home_short_name,
        m ->> '$.awayTeam.shortName' as away_short_name,
        (m ->> '$.score.fullTime.home')::int as home_score,
        (m ->> '$.score.fullTime.away')::int as away_score,
        m ->> '$.venue' as venue_name,
        m ->> '$.referees[0].name' as referee,
        (m ->> '$.matchday')::int as matchday
    from elements
)
select *,
    case
        when source_id is null or source_id = '0' then 'missing_id'
        when time_text is null or time_text = '' then 'missing_date'
        when kickoff_utc is null then 'bad_date'
        when home_team_source_id is null or away_team_source_id is null then 'missing_team'
    end as reason
from (select *, {{iso_instant}} as kickoff_utc from fields)
union all by name
select page_id, -1 as pos, source, 'unreadable_page' as reason from pages where not readable
