select source, source_id, status, kickoff_utc, home_score, away_score, fetched_at
from {{parse_match_pages}}
qualify row_number() over (partition by source, source_id order by fetched_at desc, page_id desc, pos desc) = 1
