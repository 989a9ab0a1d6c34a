select r.source, r.source_id, player.canonical_id, name, team_source_id, team.canonical_id as team_canonical_id,
    position, nationality, date_of_birth, height_cm, preferred_foot
from player_records r
left join id_mappings player
    on player.entity_type = 'player' and player.source = r.source and player.source_id = r.source_id
left join id_mappings team on team.entity_type = 'team' and team.source = r.source and team.source_id = team_source_id
where r.source_id is not null and name is not null
qualify row_number() over (partition by r.source, r.source_id order by record_id desc) = 1
