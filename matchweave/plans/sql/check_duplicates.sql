with counts (table_name, key, rows_checked, rows_failed) as (
    select 'odds_log', 'source+match_canonical_id+bookmaker+market+selection+captured_at',
        sum(n), count(*) filter (n > 1)
    from (
        select count(*) n from odds_log group by source, match_canonical_id, bookmaker, market, selection, captured_at
    )
    union all select 'odds_log', 'row_id', sum(n), count(*) filter (n > 1)
    from (select count(*) n from odds_log group by row_id)
    union all select 'team_records', 'source+source_id', sum(n), count(*) filter (n > 1)
    from (select count(*) n from team_records group by source, source_id)
    union all select 'player_records', 'source+source_id', sum(n), count(*) filter (n > 1)
    from (select count(*) n from player_records group by source, source_id)
    union all select 'stored_matches', 'source+source_id', sum(n), count(*) filter (n > 1)
    from (select count(*) n from stored_matches group by source, source_id)
    union all select 'lineitem', 'l_orderkey+l_linenumber', sum(n), count(*) filter (n > 1)
    from (select count(*) n from lineitem group by l_orderkey, l_linenumber)
)
select table_name, 'duplicates:' || key as check_name, rows_failed = 0 as passed,
    coalesce(rows_checked, 0)::bigint as rows_checked, rows_failed
from counts
