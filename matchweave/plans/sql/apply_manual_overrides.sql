with overrides as (
    select entity_type, source, source_id, arg_max(canonical_id, action_id) as canonical_id
    from curator_actions
    where action = 'override'
        and entity_type is not null and source is not null and source_id is not null and canonical_id is not null
    group by all
)
select o.*, m.canonical_id as mapped_id,
    case
        when entity_type not in ('team', 'player') then 'ignored'
        when m.canonical_id is null then 'applies'
        when m.canonical_id = o.canonical_id then 'agrees'
        else 'blocked'
    end as effect
from overrides o left join id_mappings m using (entity_type, source, source_id)
