with feed as (
    select *, date_trunc('week', timezone('UTC', fetched_at))::date as week_start from {{parse_match_pages}}
), states as (
    select *, count(*) over (partition by week_start, source, source_id) as records
    from feed
    qualify row_number() over (partition by week_start, source, source_id order by page_id desc, pos desc) = 1
    union all by name
    select * from stored_matches
), compared as (
    select week_start, records, details,
        lag(details) over (partition by source, source_id order by week_start nulls first) as before
    from (
        select *, (
            competition, season, kickoff_utc, status, home_team_source_id, away_team_source_id, home_score,
            away_score, venue_name, referee, matchday
        ) as details
        from states
    )
), loads as (
    select week_start,
        sum(records)::bigint as records,
        count(*) filter (before is null) as inserted,
        count(before) filter (before is distinct from details) as changed,
        count(before) filter (before is not distinct from details) as unchanged
    from compared
    where week_start is not null
    group by week_start
)
select *, ((select count(*) from stored_matches) + sum(inserted) over (order by week_start))::bigint as table_rows
from loads
