select r.source, player_canonical_id, season,
    count(*) as appearances,
    sum(minutes_played)::bigint as minutes,
    sum(rating * minutes_played) / sum(minutes_played) as weighted_rating,
    max(rating) as best_rating
from {{load_player_ratings}} r join stored_matches on canonical_id = match_canonical_id
where rating between 0 and 10 and minutes_played > 0
group by all
