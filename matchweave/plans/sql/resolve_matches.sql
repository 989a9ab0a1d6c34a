with citations as (
    select source, e.match_source_id as source_id, count(*) as mentions
    from (select source, unnest(ratings) as e from (select distinct record_id, source, ratings from player_records))
    where e.match_source_id is not null
    group by all
)
select source, source_id, mentions, if(m.canonical_id is null, 'new', 'exact') as status, m.canonical_id as mapped_id,
    coalesce(
        m.canonical_id, 'match_' || sha256(concat_ws(':', length(source), source, length(source_id), source_id))[:32]
    ) as canonical_id
from citations left join (from id_mappings where entity_type = 'match') m using (source, source_id)
