select distinct row_id, market, price_decimal, list_filter([
    if(market in ('1x2', 'over_under', 'btts', 'asian_handicap', 'double_chance', 'correct_score'), null, 'bad_market'),
    if(price_decimal is null, 'missing_price', null),
    if(price_decimal < 1.01, 'low_price', null)
], lambda broken: broken is not null) as violations
from odds_log anti join {{storable_prices}} using (row_id)
