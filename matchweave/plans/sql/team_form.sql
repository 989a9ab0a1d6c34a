with sides as {{appearances}}, recent as (
    select s.match_canonical_id, s.side, e.points, e.goals_for, e.goals_against
    from sides s
    left join (from sides where is_played) e
        on e.source = s.source and e.team_source_id = s.team_source_id and e.kickoff_utc < s.kickoff_utc
    qualify row_number() over (
        partition by s.match_canonical_id, s.side order by e.kickoff_utc desc, e.canonical_id desc, e.side = 'home' desc
    ) <= 5
)
select match_canonical_id, side,
    count(points)::int as games,
    coalesce(sum(points), 0)::int as points,
    coalesce(sum(goals_for), 0)::int as goals_for,
    coalesce(sum(goals_against), 0)::int as goals_against
from recent
group by all
