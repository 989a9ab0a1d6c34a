select canonical_id,
    list_sort(list(distinct source)) as sources,
    last(name order by ingested_at, record_id) filter (name != '') as name,
    last(country order by ingested_at, record_id) filter (country != '') as country,
    last(league order by ingested_at, record_id) filter (league != '') as league,
    last(venue_name order by ingested_at, record_id) filter (venue_name != '') as venue_name,
    last(founded_year order by ingested_at, record_id) filter (founded_year is not null) as founded_year,
    last(venue_lat order by ingested_at, record_id) filter (venue_lat + venue_lon is not null) as venue_lat,
    last(venue_lon order by ingested_at, record_id) filter (venue_lat + venue_lon is not null) as venue_lon
from team_records join (from id_mappings where entity_type = 'team') using (source, source_id)
group by canonical_id
