select 'matches' as table_name, count(*) as row_count from stored_matches
union all select 'id_mappings', count(*) from id_mappings
union all select 'canonical_teams', count(*) from canonical_entities where entity_type = 'team'
union all select 'canonical_players', count(*) from canonical_entities where entity_type = 'player'
union all select 'entity_review_queue', count(*) from review_queue
union all select 'manual_overrides', count(*) from {{apply_manual_overrides}}
union all select unnest([
    'teams', 'players', 'xg_records', 'odds_snapshots', 'squad_valuations', 'player_ratings', 'injury_reports',
    'weather_records', 'quality_check_results'
]), 0
