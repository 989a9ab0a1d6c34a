select page_id, pos, reason, source_id from {{match_records}} where reason is not null
