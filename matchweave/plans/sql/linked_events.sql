-- The rows of the surrounding query's to_link (source, event_key, home_id, away_id, starts_at, max_hours), linked.
select e.*,
    case
        when home.canonical_id is null or away.canonical_id is null then 'unmapped_team'
        when m.canonical_id is null then 'no_fixture'
        else 'linked'
    end as outcome,
    m.canonical_id as match_canonical_id,
    abs(floor(epoch(m.kickoff_utc) / 3600) - floor(epoch(e.starts_at) / 3600))::int as hours_apart
from to_link e
left join id_mappings home on home.entity_type = 'team' and home.source = e.source and home.source_id = e.home_id
left join id_mappings away on away.entity_type = 'team' and away.source = e.source and away.source_id = e.away_id
left join {{matches_with_teams}} m
    on m.home_team_id = home.canonical_id and m.away_team_id = away.canonical_id
    and abs(floor(epoch(m.kickoff_utc) / 3600) - floor(epoch(e.starts_at) / 3600)) <= e.max_hours
qualify row_number() over (
    partition by e.source, e.event_key order by abs(epoch_us(m.kickoff_utc) - epoch_us(e.starts_at)), m.canonical_id
) = 1
