with to_link as (
    select *, match_source_id as event_key, played_at as starts_at, 36 as max_hours
    from {{extract_xg_results}}
    qualify row_number() over (partition by source, match_source_id order by page_id desc, pos desc) = 1
)
select source, match_source_id, page_id, pos, outcome, match_canonical_id, hours_apart, home_xg, away_xg
from {{linked_events}}
