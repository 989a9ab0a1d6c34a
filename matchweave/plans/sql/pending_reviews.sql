select review_id, row_number() over (order by created_at nulls last, review_id) as queue_position,
    entity_type, source, source_id, candidate_name, candidate_display_name, match_score
from review_queue
where status = 'pending'
