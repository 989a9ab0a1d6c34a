select *
from (select *, {{iso_instant}} as starts_at from (select distinct *, commence_time as time_text from odds_polls))
where event_id is not null and home_team is not null and away_team is not null and starts_at is not null
