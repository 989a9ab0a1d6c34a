select r.source, player_canonical_id, m.canonical_id as match_canonical_id, e.rating, e.minutes_played
from (select *, unnest(ratings) as e, generate_subscripts(ratings, 1) as place from {{mapped_player_records}}) r
join id_mappings m on m.entity_type = 'match' and m.source = r.source and m.source_id = e.match_source_id
where e.rating is not null
qualify row_number() over (
    partition by r.source, player_canonical_id, m.canonical_id order by record_id desc, place desc
) = 1
