select source, source_id, canonical_id, name, short_name, country, league, founded_year, venue_name, venue_lat,
    venue_lon, ingested_at
from team_records left join (from id_mappings where entity_type = 'team') using (source, source_id)
where source_id is not null and name is not null
qualify row_number() over (partition by source, source_id order by record_id desc) = 1
