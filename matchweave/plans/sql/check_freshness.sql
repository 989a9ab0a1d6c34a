with newest (table_name, column_name, max_age, rows_checked, micros) as (
    select 'odds_log', 'captured_at', 24, count(*), epoch_us(max(captured_at)) from odds_log
    union all select 'odds_polls', 'fetched_at', 1, count(*), epoch_us(max(fetched_at)) from odds_polls
    union all select 'xg_pages', 'fetched_at', 168, count(*), epoch_us(max(fetched_at)) from xg_pages
    union all select 'stored_matches', 'ingested_at', 24, count(*), epoch_us(max(ingested_at)) from stored_matches
    union all select 'stored_matches', 'kickoff_utc', 24, count(*), epoch_us(max(kickoff_utc)) from stored_matches
    union all select 'id_mappings', 'mapped_at', 168, count(*), epoch_us(max(mapped_at)) from id_mappings
    union all select 'events', 'ts', 24, count(*), epoch_us(max(ts)) from events
)
select table_name, 'freshness:' || column_name as check_name, coalesce(age_hours <= max_age, false) as passed,
    rows_checked, if(age_hours <= max_age, 0, rows_checked) as rows_failed, age_hours
from (select *, (epoch_us(timestamp '2026-04-01') - micros) / 3600e6 as age_hours from newest)
