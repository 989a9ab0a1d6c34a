with quotes as (
    select *, (epoch_us(kickoff_utc) - epoch_us(captured_at)) / 3600e6 as lead_hours
    from {{prices_before_kickoff}}
    qualify row_number() over (
        partition by source, match_canonical_id, bookmaker, market, selection, line, captured_at order by row_id desc
    ) = 1
)
select bookmaker, market,
    case when lead_hours >= 24 then 'from_24h' when lead_hours >= 1 then '1h_to_24h' else 'under_1h' end as lead_time,
    count(*) as quotes,
    count(*) filter (q.price_decimal > c.price_decimal) as beat_close,
    avg(q.price_decimal / c.price_decimal) as mean_ratio
from quotes q join {{closing_lines}} c using (source, match_canonical_id, bookmaker, market, selection)
where q.line is not distinct from c.line and q.captured_at < c.captured_at
group by all
