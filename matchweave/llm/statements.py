"""Reference implementations of selected jobs in plain DuckDB SQL, not designed to scale."""

_REACHABILITY_CTE = """
    reached(id, other) as (
        select a, b from links
        union
        select id, b from reached join links on other = a
    ),
    components as (select id, min(other) as component_id from reached group by id)"""

EMBEDDING_DUPLICATES = f"""
    with recursive usable as (
        select vec_id, embedding::double[] as vector
        from embeddings
        where list_count(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            and list_count(list_filter(embedding, lambda x: x != 0)) > 0
    ),
    links as (
        select one.vec_id as a, another.vec_id as b
        from usable one join usable another on one.vec_id != another.vec_id
        where list_cosine_similarity(one.vector, another.vector) >= 0.9
    ), {_REACHABILITY_CTE}
    select
        vec_id,
        (select count(*) from links where a = vec_id) as n_links,
        coalesce(components.component_id, vec_id) as component_id,
        coalesce(components.component_id, vec_id) = vec_id as kept
    from embeddings left join components on id = vec_id"""

TEXT_DUPLICATES = rf"""
    with recursive worded as (
        select doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) as words
        from documents
    ),
    shingles as (
        select distinct doc_id, concat_ws(' ', word, lead(word) over onwards, lead(word, 2) over onwards) as shingle
        from (select doc_id, len(words) as n, unnest(words) as word, generate_subscripts(words, 1) as place from worded)
        window onwards as (partition by doc_id order by place)
        qualify place <= greatest(n - 2, 1)
    ),
    sized as (select *, count(*) over (partition by doc_id) as size from shingles),
    links as (
        select one.doc_id as a, another.doc_id as b
        from sized one join sized another using (shingle)
        group by a, b, one.size, another.size
        having 100 * count(*) >= 85 * (one.size + another.size - count(*))
    ), {_REACHABILITY_CTE}
    select
        doc_id,
        (select count(*) from shingles where shingles.doc_id = documents.doc_id) as n_shingles,
        coalesce(components.component_id, doc_id) as component_id,
        coalesce(components.component_id, doc_id) = doc_id as kept
    from documents left join components on id = doc_id"""

_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

BENCHMARK_MATCHES = f"""
    with counted as (
        select doc_id, term, count(*) as tf from (select doc_id, {_TERMS} as term from documents) group by all
    ),
    sized as (select doc_id, sum(tf) as n from counted group by doc_id),
    norms as (select doc_id, 75 + (25 * n * count(*) over ()) // sum(n) over () as m from sized),
    weights as (
        select term, floor(1000 * ln((2 * (select count(*) from sized) + 2) / (2 * count(*) + 1)))::bigint as w
        from counted group by term
    ),
    scored as (
        select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::bigint as score
        from (select item_id, {_TERMS} as term from (select distinct * from benchmark))
        join weights using (term) join counted using (term) join norms using (doc_id)
        group by all
    )
    select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
    from scored where score > 0 qualify rank <= 20"""
