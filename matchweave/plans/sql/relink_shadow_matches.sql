select shadow_id, match_canonical_id,
    (select count(distinct row_id) from odds_log o where o.match_canonical_id = shadow_id) as rows_moved
from (
    select m.canonical_id as shadow_id, min(l.match_canonical_id) as match_canonical_id
    from {{link_odds_events}} l
    join id_mappings m on m.entity_type = 'match' and m.source = l.source and m.source_id = l.event_id
    where outcome = 'linked' and m.canonical_id not in (select canonical_id from stored_matches)
    group by all
)
