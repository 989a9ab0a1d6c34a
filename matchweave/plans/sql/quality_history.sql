with runs as (
    select timezone('UTC', month) as run_at
    from generate_series(timestamp '2024-08-01', timestamp '2026-04-01', interval 1 month) months (month)
), seen as (
    select run_at, row_id, price_decimal, row_number() over (partition by run_at, row_id) as copy
    from runs left join odds_log on received_at < run_at
), results as (
    select run_at, 'null_rate:price_decimal' as check_name, count(row_id) as rows_checked,
        count(row_id) filter (price_decimal is null) as rows_failed
    from seen group by run_at
    union all
    select run_at, 'range:price_decimal', count(price_decimal),
        count(*) filter (price_decimal not between 1.01 and 1000)
    from seen group by run_at
    union all
    select run_at, 'duplicates:row_id', count(row_id), count(*) filter (copy = 2) from seen group by run_at
)
select run_at, check_name, rows_failed = 0 as passed, rows_checked, rows_failed,
    rows_failed - lag(rows_failed) over (partition by check_name order by run_at) as new_failures
from results
