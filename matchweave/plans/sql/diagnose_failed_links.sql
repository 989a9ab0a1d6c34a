with failed as (
    select p.source, p.event_id, starts_at, home.canonical_id as home, away.canonical_id as away
    from {{valid_polls}} p
    join {{link_odds_events}} l on l.source = p.source and l.event_id = p.event_id and outcome = 'no_fixture'
    left join id_mappings home on home.entity_type = 'team' and home.source = p.source and home.source_id = home_team
    left join id_mappings away on away.entity_type = 'team' and away.source = p.source and away.source_id = away_team
    qualify row_number() over (partition by p.source, p.event_id order by poll_id desc) = 1
), nearest_each_way as (
    select e.source, event_id, if(side = 'home', 'kickoff_moved', 'sides_swapped') as cause, match_canonical_id,
        abs(floor(epoch(kickoff_utc) / 3600) - floor(epoch(starts_at) / 3600))::int as hours_apart
    from failed e join {{appearances}} on team_id = home and opponent_id = away
    where hours_apart <= 14 * 24
    qualify row_number() over (
        partition by e.source, event_id, side
        order by abs(epoch_us(kickoff_utc) - epoch_us(starts_at)), match_canonical_id
    ) = 1
)
select source, event_id, coalesce(cause, 'fixture_missing') as cause, match_canonical_id, hours_apart
from failed left join nearest_each_way using (source, event_id)
qualify row_number() over (partition by source, event_id order by hours_apart, cause) = 1
