with counts (table_name, minimum, rows_checked) as (
    select 'match_pages', 100, count(*) from match_pages
    union all select 'odds_polls', 1000, count(*) from odds_polls
    union all select 'xg_pages', 50, count(*) from xg_pages
    union all select 'weather_payloads', 500, count(*) from weather_payloads
    union all select 'stored_matches', 1000, count(*) from stored_matches
    union all select 'odds_log', 100000, count(*) from odds_log
    union all select 'lineitem', 10000, count(*) from lineitem
)
select table_name, 'row_count' as check_name, rows_checked >= minimum as passed, rows_checked,
    greatest(minimum - rows_checked, 0) as rows_failed
from counts
