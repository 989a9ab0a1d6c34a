with feed as (
    select * exclude (page_id, pos, fetched_at)
    from {{parse_match_pages}}
    qualify row_number() over (partition by source, source_id order by page_id desc, pos desc) = 1
)
select source, source_id,
    coalesce(mapped.canonical_id, 'new:' || source || ':' || source_id) as match_ref,
    coalesce(
        mapped.canonical_id,
        'match_' || sha256(concat_ws(':', length(source), source, length(source_id), source_id))[:32]
    ) as canonical_id,
    if(was_stored, 'replaced', 'inserted') as change,
    feed.* exclude (source, source_id)
from feed
left join (from id_mappings where entity_type = 'match') mapped using (source, source_id)
left join (select distinct source, source_id, true as was_stored from stored_matches) using (source, source_id)
union all by name
select * exclude (ingested_at), canonical_id as match_ref, 'kept' as change
from stored_matches anti join feed using (source, source_id)
