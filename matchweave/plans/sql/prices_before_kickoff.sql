select o.*, kickoff_utc
from odds_log o join stored_matches on canonical_id = match_canonical_id
where price_decimal between 1.01 and 1000 and captured_at <= kickoff_utc
