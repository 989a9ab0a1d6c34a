with to_link as (
    select source, event_id as event_key, home_team as home_id, away_team as away_id, starts_at, 12 as max_hours
    from {{valid_polls}}
    qualify row_number() over (partition by source, event_id order by poll_id desc) = 1
)
select source, event_key as event_id, outcome, match_canonical_id, hours_apart from {{linked_events}}
