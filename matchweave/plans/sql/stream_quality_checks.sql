select source, timezone('UTC', received_at)::date as received_day, check_name,
    count(*) filter (fails) = 0 as passed, count(fails) as rows_checked, count(*) filter (fails) as rows_failed
from (
    select *, 'null_rate:price_decimal' as check_name, price_decimal is null as fails from odds_log
    union all select *, 'range:price_decimal', price_decimal not between 1.01 and 1000 from odds_log
    union all select *, 'late:captured_at', epoch_us(received_at) - epoch_us(captured_at) > 24 * 3600e6 from odds_log
)
group by all
