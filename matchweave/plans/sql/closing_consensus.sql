with closings as (
    select match_canonical_id, bookmaker, selection, 1 / last(price_decimal order by captured_at, row_id) as implied
    from {{prices_before_kickoff}}
    where market = '1x2' and selection in ('home', 'draw', 'away')
    group by all
), fair as (
    select *, implied / sum(implied) over book as p
    from closings
    window book as (partition by match_canonical_id, bookmaker)
    qualify count(*) over book = 3
)
select match_canonical_id,
    count(distinct bookmaker) as bookmakers,
    avg(p) filter (selection = 'home') as p_home,
    avg(p) filter (selection = 'draw') as p_draw,
    avg(p) filter (selection = 'away') as p_away
from fair
group by all
