with recursive listed as {{matches_with_teams}}, neighbours as (
    select a.canonical_id as a, b.canonical_id as b
    from listed a join listed b using (home_team_id, away_team_id)
    where abs(floor(epoch(a.kickoff_utc) / 3600) - floor(epoch(b.kickoff_utc) / 3600)) <= 12
), reached (canonical_id, other) as (
    select canonical_id, canonical_id from listed
    union select canonical_id, b from reached join neighbours on a = other
)
select canonical_id, fixture_id,
    count(*) over fixture as listings,
    count(distinct source) over fixture as sources,
    count(distinct if(status = 'finished', home_score || ':' || away_score, null)) over fixture > 1 as score_conflict
from listed join (select canonical_id, min(other) as fixture_id from reached group by all) using (canonical_id)
window fixture as (partition by fixture_id)
