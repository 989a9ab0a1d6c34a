with reports as {{load_injury_reports}}, once_members as (
    select match_canonical_id, side, team_id, player_canonical_id, kickoff_utc
    from {{appearances}}
    join (select distinct team_canonical_id as team_id, player_canonical_id from reports) using (team_id)
)
select match_canonical_id, side, player_canonical_id, status, reported_at
from (
    select *
    from once_members join reports using (player_canonical_id)
    where reported_at < kickoff_utc
    qualify row_number() over (
        partition by match_canonical_id, side, player_canonical_id order by reported_at desc, source
    ) = 1
)
where team_canonical_id = team_id and status != 'returned'
    and (expected_return is null or expected_return > timezone('UTC', kickoff_utc)::date)
