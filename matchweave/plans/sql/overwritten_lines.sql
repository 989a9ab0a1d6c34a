select source, bookmaker, market,
    count(*) as stored_keys,
    sum(lines)::bigint as keys_with_line,
    count(*) filter (lines > 1) as colliding_keys,
    (sum(lines) - count(*))::bigint as prices_lost
from (
    select source, bookmaker, market, count(distinct line) + max((line is null)::int) as lines
    from {{storable_prices}}
    group by source, bookmaker, market, match_canonical_id, selection, captured_at
)
group by all
