with valuations as (
    select *
    from {{load_squad_valuations}}
    where market_value > 0
    qualify row_number() over (partition by player_canonical_id, valuation_date order by source) = 1
), once_members as (
    select match_canonical_id, side, team_id, player_canonical_id, timezone('UTC', kickoff_utc)::date as match_day
    from {{appearances}}
    join (select distinct team_canonical_id as team_id, player_canonical_id from valuations) using (team_id)
)
select match_canonical_id, side, currency, count(*) as players, sum(market_value) as squad_value
from (
    select *
    from once_members join valuations using (player_canonical_id)
    where valuation_date < match_day
    qualify row_number() over (
        partition by match_canonical_id, side, player_canonical_id order by valuation_date desc
    ) = 1
)
where team_canonical_id = team_id
group by all
