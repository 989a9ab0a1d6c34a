with flagged as (
    select o.source, match_canonical_id, bookmaker, market, selection, captured_at,
        coalesce(o.is_opening, false) as was_opening,
        coalesce(o.is_closing, false) as was_closing,
        coalesce(captured_at = min(captured_at) filter (captured_at <= kickoff_utc) over series, false) as is_opening,
        coalesce(captured_at = max(captured_at) filter (captured_at <= kickoff_utc) over series, false) as is_closing
    from {{upsert_odds_snapshots}} o join stored_matches on canonical_id = match_canonical_id
    window series as (partition by o.source, match_canonical_id, bookmaker, market, selection)
)
select * from flagged where was_opening != is_opening or was_closing != is_closing
