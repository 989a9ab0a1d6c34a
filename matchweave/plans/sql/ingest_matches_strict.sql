select page_id, source, records_fetched, if(failed_stage is null, records_fetched, 0) as records_stored, failed_stage
from (
    select page_id, source,
        count(pos) filter (reason is null or reason in ('bad_date', 'missing_team')) as records_fetched,
        case
            when bool_or(reason = 'unreadable_page') then 'fetch'
            when bool_or(reason in ('bad_date', 'missing_team')) then 'transform'
        end as failed_stage
    from (select distinct page_id, source from match_pages)
    left join {{match_records}} using (page_id, source)
    group by page_id, source
)
