with births as (
    select 'player' as entity_type, source, source_id, arg_max(date_of_birth, record_id) as born
    from player_records
    where date_of_birth is not null
    group by all
), members as (
    select *, count(*) over (partition by entity_type, canonical_id, source) as ids_of_source
    from id_mappings left join births using (entity_type, source, source_id)
    where entity_type in ('team', 'player')
)
select entity_type, canonical_id,
    count(*) as mappings,
    count(distinct source) filter (ids_of_source > 1) as colliding_sources,
    count(distinct born) as birth_dates,
    min(confidence) as lowest_confidence
from members
group by entity_type, canonical_id
having colliding_sources > 0 or birth_dates > 1
