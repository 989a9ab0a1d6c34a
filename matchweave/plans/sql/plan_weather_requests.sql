with grounds as (
    select source, source_id as home_team_source_id, venue_lat as lat, venue_lon as lon
    from team_records
    where venue_lat between -90 and 90 and venue_lon between -180 and 180
    qualify row_number() over (partition by source, source_id order by record_id desc) = 1
)
select canonical_id as match_canonical_id, lat, lon, timezone('UTC', kickoff_utc)::date as request_date,
    if(kickoff_utc < timestamptz '2026-04-01 00:00:00+00', 'archive', 'forecast') as endpoint
from stored_matches join grounds using (source, home_team_source_id)
where canonical_id not in (select match_canonical_id from weather_payloads)
