with books as (
    select * exclude (bookmakers, time_text),
        unnest(bookmakers) as book, generate_subscripts(bookmakers, 1)::int - 1 as book_pos
    from {{valid_polls}}
), markets as (
    select * exclude (book), coalesce(book.key, 'unknown') as bookmaker, book.last_update as time_text,
        unnest(book.markets) as offer, generate_subscripts(book.markets, 1)::int - 1 as market_pos
    from books
), outcomes as (
    select * exclude (offer), coalesce(offer.key, 'h2h') as market_key,
        unnest(offer.outcomes) as outcome, generate_subscripts(offer.outcomes, 1)::int - 1 as outcome_pos
    from markets
), prices as (
    select poll_id, book_pos, market_pos, outcome_pos, source, event_id, bookmaker,
        case market_key
            when 'h2h' then '1x2' when 'totals' then 'over_under'
            when 'spreads' then 'asian_handicap' when 'btts' then 'btts'
        end as market,
        case market_key
            when 'h2h' then
                case coalesce(outcome.name, '') when home_team then 'home' when away_team then 'away' else 'draw' end
            when 'spreads' then if(coalesce(outcome.name, '') = home_team, 'home', 'away')
            else lower(coalesce(outcome.name, ''))
        end as selection,
        outcome.point as line,
        outcome.price as price_decimal,
        if(time_text != '', {{iso_instant}}, fetched_at) as captured_at,
        abs(epoch_us(fetched_at) - epoch_us(starts_at)) <= 3600e6 as is_closing
    from outcomes
)
select * from prices where market is not null and price_decimal >= 1.01 and captured_at is not null
