select distinct *,
    coalesce(regexp_extract_all(html, '(?is)<script(?:[\s/][^>]*)?>(.*?)(?:</script[\s/>]|$)', 1), []) as scripts
from xg_pages
