select source,
    case lower(league)
        when 'epl' then 'EPL' when 'premier_league' then 'EPL' when 'la_liga' then 'La_liga'
        when 'bundesliga' then 'Bundesliga' when 'serie_a' then 'Serie_A' when 'ligue_1' then 'Ligue_1'
        when 'rfpl' then 'RFPL' else league
    end as league_code,
    season,
    count(*) as fetches,
    count(data) as readable,
    last(page_id order by fetched_at, page_id) as newest_page_id,
    last(data is null order by fetched_at, page_id) as refetch
from {{page_data}}
group by all
