with results as (
    select match_canonical_id, home_xg, away_xg
    from {{link_xg_results}}
    where home_xg between 0 and 15 and away_xg between 0 and 15
    qualify row_number() over (partition by match_canonical_id order by page_id desc, pos desc) = 1
)
select team_id as team_canonical_id, season,
    count(*) as games,
    sum(goals_for)::bigint as goals_for,
    sum(goals_against)::bigint as goals_against,
    sum(if(side = 'home', home_xg, away_xg)) as xg_for,
    sum(if(side = 'home', away_xg, home_xg)) as xg_against
from {{appearances}} join results using (match_canonical_id)
where is_played
group by all
