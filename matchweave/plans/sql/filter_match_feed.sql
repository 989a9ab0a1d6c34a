select source, source_id, competition_code, kickoff_utc, matchday, home_score, away_score
from {{match_records}}
where reason is null and season_start like '2025%' and status_code = 'FINISHED'
    and timezone('UTC', kickoff_utc)::date between date '2026-02-01' and date '2026-02-28'
qualify row_number() over (partition by source, source_id order by page_id desc, pos desc) = 1
