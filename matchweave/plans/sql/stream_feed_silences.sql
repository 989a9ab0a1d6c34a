select source, bookmaker,
    lag(received_at) over (partition by source, bookmaker order by received_at) as silent_from,
    received_at as silent_until
from (select distinct source, bookmaker, received_at from odds_log)
qualify epoch_us(silent_until) - epoch_us(silent_from) > 6 * 3600e6
