"""Reference implementations of corpus queries in DuckDB SQL."""

BENCHMARK_OVERLAP_SQL = r"""
with texts as (
    select true as is_item, item_id as id, text from benchmark
    union all
    select false, doc_id, text from documents
), worded as materialized (
    select is_item, id, row_number() over () as row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
), items as (
    select id, words, least(len(words), 10) as width from worded where is_item and len(words) > 0
), windows as (
    select id as item_id, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda place: array_to_string(words[place:place + width - 1], ' '))) as phrase
    from items
), phrases as (
    select row_id, unnest(range(1, len(words) - width + 2)) as place,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda place: array_to_string(words[place:place + width - 1], ' '))) as phrase
    from worded join (select distinct width from items) on width <= len(words)
    where not is_item
), hits as (
    select row_id, item_id::varchar as item, unnest(range(place, place + width)) as word
    from phrases join windows using (phrase)
), totals as (
    select row_id, count(distinct word) as n_hit, count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as names
    from hits group by row_id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit,
    coalesce(n_items, 0) as n_items, sha256(coalesce(names, '')) as items_sha256,
    n_hit is not null as contaminated
from worded left join totals using (row_id)
where not is_item
"""

EXACT_COPIES_SQL = r"""
select doc_id, first(doc_id) over by_standing as keep_id,
    count(*) over (partition by normal) as group_size, row_number() over by_standing = 1 as kept,
    sha256(normal) as text_sha256
from (
    select doc_id, length(coalesce(text, '')) as characters,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as normal
    from documents
)
window by_standing as (partition by normal order by characters desc, doc_id nulls last)
"""
