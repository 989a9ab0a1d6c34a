with listed as {{matches_with_teams}}
select *, canonical_id as match_canonical_id,
    case when goals_for > goals_against then 3 when goals_for = goals_against then 1 else 0 end as points
from (
    select *, 'home' as side, home_team_source_id as team_source_id, home_team_id as team_id,
        away_team_id as opponent_id, home_score as goals_for, away_score as goals_against
    from listed
    union all
    select *, 'away', away_team_source_id, away_team_id, home_team_id, away_score, home_score from listed
)
