with counts (table_name, column_name, max_share, rows_checked, filled) as (
    select 'team_records', 'name', 0.0, count(*), count(name) from team_records
    union all select 'team_records', 'country', 0.25, count(*), count(country) from team_records
    union all select 'player_records', 'date_of_birth', 0.05, count(*), count(date_of_birth) from player_records
    union all select 'odds_log', 'price_decimal', 0.01, count(*), count(price_decimal) from odds_log
    union all select 'odds_log', 'line', 0.5, count(*), count(line) from odds_log
    union all select 'stored_matches', 'referee', 0.5, count(*), count(referee) from stored_matches
    union all select 'orders', 'o_custkey', 0.0, count(*), count(o_custkey) from orders
)
select table_name, 'null_rate:' || column_name as check_name,
    rows_checked - filled <= max_share * rows_checked as passed,
    rows_checked,
    rows_checked - filled as rows_failed,
    (rows_checked - filled) / nullif(rows_checked, 0) as null_share
from counts
