select r.source, player_canonical_id, coalesce(e.reported_at, ingested_at) as reported_at,
    team.canonical_id as team_canonical_id, e.status, e.description, e.start_date, e.expected_return
from (select *, unnest(injuries) as e, generate_subscripts(injuries, 1) as place from {{mapped_player_records}}) r
left join id_mappings team on team.entity_type = 'team' and team.source = r.source and team.source_id = e.team_source_id
where e.status in ('injured', 'suspended', 'doubtful', 'returned')
qualify row_number() over (
    partition by r.source, player_canonical_id, reported_at order by record_id desc, place desc
) = 1
