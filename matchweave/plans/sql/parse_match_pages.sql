select page_id, pos, source, fetched_at, source_id, competition,
    coalesce(nullif(season_start, '')[:4] || '/' || nullif(season_end, '')[:4], 'unknown/unknown') as season,
    kickoff_utc,
    case
        when status_code in ('IN_PLAY', 'PAUSED') then 'live'
        when status_code in ('FINISHED', 'AWARDED') then 'finished'
        when status_code in ('POSTPONED', 'SUSPENDED') then 'postponed'
        when status_code = 'CANCELLED' then 'cancelled'
        else 'scheduled'
    end as status,
    home_team_source_id, away_team_source_id, home_score, away_score, venue_name, referee, matchday
from {{match_records}}
where reason is null
