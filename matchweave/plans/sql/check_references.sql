with teams as (
    select distinct source, source_id as id from team_records
), counts (table_name, column_name, rows_checked, with_parent) as (
    select 'stored_matches', 'home_team_source_id', count(home_team_source_id), count(id)
    from stored_matches c left join teams t on t.source = c.source and id = home_team_source_id
    union all select 'stored_matches', 'away_team_source_id', count(away_team_source_id), count(id)
    from stored_matches c left join teams t on t.source = c.source and id = away_team_source_id
    union all select 'player_records', 'team_source_id', count(team_source_id), count(id)
    from player_records c left join teams t on t.source = c.source and id = team_source_id
    union all select 'odds_log', 'match_canonical_id', count(match_canonical_id), count(canonical_id)
    from odds_log left join stored_matches on canonical_id = match_canonical_id
)
select table_name, 'referential_integrity:' || column_name as check_name, with_parent = rows_checked as passed,
    rows_checked, rows_checked - with_parent as rows_failed
from counts
