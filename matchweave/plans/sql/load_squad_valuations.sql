select r.source, player_canonical_id, e.valuation_date, team.canonical_id as team_canonical_id, e.market_value,
    coalesce(e.currency, 'EUR') as currency
from (select *, unnest(valuations) as e, generate_subscripts(valuations, 1) as place from {{mapped_player_records}}) r
left join id_mappings team on team.entity_type = 'team' and team.source = r.source and team.source_id = e.team_source_id
where e.valuation_date is not null and e.market_value is not null
qualify row_number() over (
    partition by r.source, player_canonical_id, e.valuation_date order by record_id desc, place desc
) = 1
