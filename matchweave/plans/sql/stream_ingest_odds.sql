with to_link as (
    select source, poll_id as event_key, home_team as home_id, away_team as away_id, starts_at, 12 as max_hours
    from {{valid_polls}}
)
select p.source,
    coalesce(l.match_canonical_id, mapped.canonical_id, 'new:' || p.source || ':' || p.event_id) as match_ref,
    bookmaker, market, selection, captured_at, line, price_decimal, is_closing
from {{flatten_odds_polls}} p
join {{linked_events}} l on l.event_key = p.poll_id and l.outcome != 'unmapped_team'
left join id_mappings mapped
    on mapped.entity_type = 'match' and mapped.source = p.source and mapped.source_id = p.event_id
qualify row_number() over (
    partition by p.source, match_ref, bookmaker, market, selection, captured_at
    order by poll_id desc, book_pos desc, market_pos desc, outcome_pos desc
) = 1
