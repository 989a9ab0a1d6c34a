with decisions as (
    select q.*, a.action_id, a.action, a.create_new
    from review_queue q join curator_actions a using (review_id)
    where q.status = 'pending' and a.action in ('approve', 'reject')
    qualify row_number() over (partition by review_id order by action_id) = 1
), writes as (
    select entity_type, source, source_id, null as action_id, canonical_id as mapped_ref, confidence from id_mappings
    union all
    select entity_type, source, source_id, action_id,
        if(action = 'approve', candidate_canonical_id, 'new:' || review_id),
        if(action = 'approve', match_score / 100, 1)
    from decisions
    where action = 'approve' or create_new is not false
), mappings as (
    select * exclude (action_id)
    from writes
    qualify row_number() over (partition by entity_type, source, source_id order by action_id desc nulls last) = 1
)
select review_id,
    case d.action when 'approve' then 'approved' when 'reject' then 'rejected' else q.status end as status,
    d.action_id, mapped_ref, confidence
from review_queue q
left join mappings using (entity_type, source, source_id)
left join decisions d using (review_id)
