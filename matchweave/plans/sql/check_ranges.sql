with counts (table_name, column_name, rows_checked, inside) as (
    select 'odds_log', 'price_decimal', count(price_decimal), count(*) filter (price_decimal between 1.01 and 1000)
    from odds_log
    union all select 'stored_matches', 'home_score', count(home_score), count(*) filter (home_score between 0 and 20)
    from stored_matches
    union all select 'stored_matches', 'matchday', count(matchday), count(*) filter (matchday >= 1) from stored_matches
    union all select 'team_records', 'venue_lat', count(venue_lat), count(*) filter (venue_lat between -90 and 90)
    from team_records
    union all select 'player_records', 'height_cm', count(height_cm), count(*) filter (height_cm between 140 and 220)
    from player_records
    union all select 'id_mappings', 'confidence', count(confidence), count(*) filter (confidence <= 1) from id_mappings
    union all select 'lineitem', 'l_discount', count(l_discount), count(*) filter (l_discount between 0 and 1)
    from lineitem
)
select table_name, 'range:' || column_name as check_name, inside = rows_checked as passed, rows_checked,
    rows_checked - inside as rows_failed
from counts
