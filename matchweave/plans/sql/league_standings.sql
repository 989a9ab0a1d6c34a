select *,
    rank() over (
        partition by source, competition, season order by points desc, goals_for - goals_against desc, goals_for desc
    )::int as place
from (
    select source, competition, season, team_source_id,
        count(*) as played,
        count(*) filter (points = 3) as won,
        count(*) filter (points = 1) as drawn,
        count(*) filter (points = 0) as lost,
        sum(goals_for)::bigint as goals_for,
        sum(goals_against)::bigint as goals_against,
        sum(points)::bigint as points
    from {{appearances}}
    where is_played
    group by all
)
