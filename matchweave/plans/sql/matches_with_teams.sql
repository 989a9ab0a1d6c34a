select m.*, home.canonical_id as home_team_id, away.canonical_id as away_team_id,
    coalesce(status = 'finished' and home_score between 0 and 20 and away_score between 0 and 20, false) as is_played
from stored_matches m
left join id_mappings home
    on home.entity_type = 'team' and home.source = m.source and home.source_id = home_team_source_id
left join id_mappings away
    on away.entity_type = 'team' and away.source = m.source and away.source_id = away_team_source_id
