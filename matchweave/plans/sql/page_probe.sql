select page_id, status_code, url, length(html) as content_length, html[:500] as head, len(scripts)::int as script_count,
    flatten([regexp_extract_all(text, 'var\s+([\pL\pN_]+)\s*=\s*JSON\.parse', 1) for text in scripts]) as variables
from {{page_scripts}}
