"""Brute-force DuckDB reference queries for the corpus jobs. Ids must be unique within each input table."""

_WORD = r"[^\x20\x09-\x0D]+"
_BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINE_DEDUP = r"""
with split as (select doc_id, string_split(text, chr(10)) as lines from documents where text != ''),
lines as (select doc_id, unnest(lines) as line, unnest(range(len(lines))) as place from split),
trimmed as (select *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') as bare from lines),
windows as (
    select doc_id, place, lead(place, 2) over later as last_place,
        [bare, lead(bare) over later, lead(bare, 2) over later] as content
    from trimmed where bare != ''
    window later as (partition by doc_id order by place)
),
repeats as (
    select * from windows where last_place is not null
    qualify row_number() over (partition by content order by doc_id, place) > 1
),
removed as (select distinct doc_id, unnest(range(place, last_place + 1)) as place, true as gone from repeats)
select doc_id, count(place) as n_lines, count(gone) as n_removed,
    sha256(coalesce(string_agg(line, chr(10) order by place) filter (gone is null), '')) as kept_sha256
from documents left join lines using (doc_id) left join removed using (doc_id, place)
group by doc_id
"""

DECONTAMINATION = f"""
with texts as (select doc_id, regexp_extract_all({_LOWERED}, '{_BENCHMARK_WORD}') as words from documents),
items as (select item_id, regexp_extract_all({_LOWERED}, '{_BENCHMARK_WORD}') as words from benchmark),
windows as (
    select item_id, least(len(words), 10) as width,
        unnest([array_to_string(words[i + 1:i + 10], ' ') for i in range(greatest(len(words) - 9, 1))]) as phrase
    from items where len(words) > 0
),
words as (select doc_id, unnest(words) as word, unnest(range(len(words))) as place from texts),
ahead as (
    select doc_id, place,
        list(word) over (partition by doc_id order by place rows between current row and 9 following) as run
    from words
),
runs as (
    select doc_id, place, width, array_to_string(run[:width], ' ') as phrase
    from ahead, (select distinct width from windows)
),
hits as (
    select doc_id, item_id::varchar as item, unnest(range(place, place + width)) as hit
    from runs join windows using (phrase, width)
),
found as (
    select doc_id, count(distinct hit) as n_hit, count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as listed
    from hits group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(listed, '')) as items_sha256, found.n_hit is not null as contaminated
from texts left join found using (doc_id)
"""

SUBSTRING_DEDUP = f"""
with texts as (select doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD}') as words from documents),
words as (select doc_id, unnest(words) as word, unnest(range(len(words))) as place from texts),
windows as (
    select doc_id, place, string_agg(word, ' ') over ahead as phrase from words
    window ahead as (partition by doc_id order by place rows between current row and 34 following)
    qualify count(*) over ahead = 35
),
repeats as (select * from windows qualify count(*) over (partition by phrase) > 1),
removed as (select distinct doc_id, unnest(range(place, place + 35)) as place, true as gone from repeats)
select doc_id, count(place) as n_words, count(gone) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (gone is null), '')) as kept_sha256
from documents left join words using (doc_id) left join removed using (doc_id, place)
group by doc_id
"""

WARC_RECORDS = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest
    from pages
),
compared as (
    select *, case when payload_bytes >= 100
        then nullif(min(page_id) over (partition by payload_digest), page_id) end as refers_to
    from payloads
)
select page_id, payload_bytes, payload_digest, if(refers_to is null, 'response', 'revisit') as record_type, refers_to
from compared
"""

JACCARD_COMPONENTS = f"""
with recursive texts as (select doc_id, regexp_extract_all({_LOWERED}, '{_WORD}') as words from documents),
words as (select doc_id, unnest(words) as word, unnest(range(len(words))) as place from texts),
shingles as (
    select distinct doc_id, string_agg(word, ' ') over ahead as shingle from words
    window ahead as (partition by doc_id order by place rows between current row and 3 following)
    qualify place = 0 or count(*) over ahead = 4
),
sizes as (select doc_id, count(shingle) as size from documents left join shingles using (doc_id) group by doc_id),
common as (
    select one.doc_id, other.doc_id as other_id, count(*) as n_common
    from shingles one join shingles other using (shingle) group by all
),
links as (
    select common.doc_id, other_id
    from common join sizes one on one.doc_id = common.doc_id join sizes other on other.doc_id = other_id
    where 100 * n_common >= 85 * (one.size + other.size - n_common)
),
reached(doc_id, other_id) as (
    select doc_id, doc_id from documents
    union
    select reached.doc_id, links.other_id from reached join links on links.doc_id = reached.other_id
)
select doc_id, size as n_shingles, min(other_id) as component_id from sizes join reached using (doc_id) group by all
"""
