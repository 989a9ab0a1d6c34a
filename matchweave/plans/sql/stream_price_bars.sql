select match_canonical_id, bookmaker, selection,
    timezone('UTC', date_trunc('hour', timezone('UTC', captured_at))) as hour_start,
    first(price_decimal order by captured_at, row_id) as open_price,
    last(price_decimal order by captured_at, row_id) as close_price,
    min(price_decimal) as low_price,
    max(price_decimal) as high_price
from odds_log
where market = '1x2' and price_decimal between 1.01 and 1000
group by all
