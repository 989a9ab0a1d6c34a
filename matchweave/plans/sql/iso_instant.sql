-- The instant in the surrounding query's column time_text, or null.
select case when regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?(Z|[+-]\d\d:\d\d)?')
    then try_cast(
        time_text[:16] || coalesce(nullif(regexp_extract(time_text[17:], '^:\d\d'), ''), ':00')
        || coalesce(nullif(regexp_extract(time_text[17:], '[+-].*'), ''), '+00:00') as timestamptz)
    end
