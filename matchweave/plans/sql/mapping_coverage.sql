with ids as (
    select 'team' as entity_type, source, source_id from team_records
    union select 'player', source, source_id from player_records
), states as (
    select entity_type, source, confidence,
        case when canonical_id is not null then 'mapped' when waits then 'pending' else 'untouched' end as state
    from ids
    left join id_mappings using (entity_type, source, source_id)
    left join (
        select distinct entity_type, source, source_id, true as waits from review_queue where status = 'pending'
    ) using (entity_type, source, source_id)
    where source_id is not null
)
select entity_type, source,
    count(*) as source_ids,
    count(*) filter (state = 'mapped') as mapped,
    count(*) filter (confidence < 1) as below_full_confidence,
    count(*) filter (state = 'pending') as pending,
    count(*) filter (state = 'untouched') as untouched
from states
group by all
