select source, competition, season,
    count(*) as finished,
    count(*) filter (odds) as with_odds,
    count(*) filter (xg) as with_xg,
    count(*) filter (weather) as with_weather,
    count(*) filter (odds and xg and weather) as with_all
from (
    select *,
        canonical_id in (select match_canonical_id from odds_log where price_decimal between 1.01 and 1000) as odds,
        canonical_id in (select match_canonical_id from {{link_xg_results}} where home_xg + away_xg is not null) as xg,
        canonical_id in (select match_canonical_id from {{ingest_weather}}) as weather
    from stored_matches
    where status = 'finished'
)
group by all
