select page_id, pos, source, match_source_id, played_at, home_id, home_name, away_id, away_name,
    try_cast(home_text as double) as home_xg, try_cast(away_text as double) as away_xg
from {{result_records}}
where reason is null
