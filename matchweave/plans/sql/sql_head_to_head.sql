select team_id as team_a, opponent_id as team_b,
    count(*) as meetings,
    count(*) filter (points = 3) as a_wins,
    count(*) filter (points = 1) as draws,
    count(*) filter (points = 0) as b_wins,
    sum(goals_for)::bigint as a_goals,
    sum(goals_against)::bigint as b_goals
from {{appearances}}
where is_played and source = 'match_api' and team_id < opponent_id
    and kickoff_utc >= timestamptz '2024-09-01 00:00:00+00' and kickoff_utc < timestamptz '2026-01-01 00:00:00+00'
group by all
having count(*) >= 2
