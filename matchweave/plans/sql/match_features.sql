with results as (
    select match_canonical_id, home_xg, away_xg
    from {{link_xg_results}}
    qualify row_number() over (partition by match_canonical_id order by page_id desc, pos desc) = 1
), weather as (
    select match_canonical_id, temp_c, condition
    from {{ingest_weather}}
    qualify row_number() over (partition by match_canonical_id order by source) = 1
), ratings as (
    select match_canonical_id, avg(rating) as mean_rating from {{load_player_ratings}} group by all
)
select match_canonical_id, kickoff_utc, home_team_id, away_team_id, home_score, away_score, p_home, p_draw, p_away,
    home_xg, away_xg, temp_c, condition, mean_rating
from (select *, canonical_id as match_canonical_id from {{matches_with_teams}})
left join {{closing_consensus}} using (match_canonical_id)
left join results using (match_canonical_id)
left join weather using (match_canonical_id)
left join ratings using (match_canonical_id)
