select source, match_canonical_id, bookmaker, market, selection, captured_at, line, price_decimal, is_opening,
    is_closing, row_id
from {{storable_prices}}
qualify row_number() over (
    partition by source, match_canonical_id, bookmaker, market, selection, captured_at order by row_id desc
) = 1
