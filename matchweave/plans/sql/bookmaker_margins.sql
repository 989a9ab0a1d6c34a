with prices as (
    select source, match_canonical_id, bookmaker, captured_at, selection, arg_max(price_decimal, row_id) as price
    from odds_log
    where market = '1x2' and selection in ('home', 'draw', 'away') and price_decimal between 1.01 and 1000
    group by all
), books as (
    select bookmaker, captured_at, sum(1 / price) as overround
    from prices
    group by source, match_canonical_id, bookmaker, captured_at
    having count(*) = 3
)
select bookmaker, date_trunc('month', timezone('UTC', captured_at))::date as month_start,
    count(*) as books,
    avg(overround) as mean_overround,
    min(overround) as min_overround,
    max(overround) as max_overround,
    count(*) filter (overround < 0.999) as underround_books
from books
group by all
