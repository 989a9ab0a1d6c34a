with known as (
    select match_canonical_id, hours_before, selection, bookmaker,
        last(price_decimal order by captured_at, row_id) as price
    from (select *, unnest([24, 6, 1]) as hours_before from {{prices_before_kickoff}})
    where market = '1x2' and greatest(captured_at, received_at) <= kickoff_utc - to_hours(hours_before)
    group by all
)
select match_canonical_id, hours_before, selection,
    count(*) as bookmakers,
    max(price) as best_price,
    first(bookmaker order by price desc, bookmaker) as best_bookmaker
from known
group by all
