with compared as (
    select *, (status, kickoff_utc, home_score, away_score)
        is distinct from lag((status, kickoff_utc, home_score, away_score)) over by_fetch as opens
    from {{parse_match_pages}}
    window by_fetch as (partition by source, source_id order by fetched_at, page_id, pos)
), numbered as (
    select *, sum(opens::int) over (partition by source, source_id order by fetched_at, page_id, pos)::int as version
    from compared
)
select source, source_id, version, status, kickoff_utc, home_score, away_score,
    min(fetched_at) as valid_from,
    lead(min(fetched_at)) over (partition by source, source_id order by version) as valid_to,
    count(*) as sightings
from numbered
group by source, source_id, version, status, kickoff_utc, home_score, away_score
