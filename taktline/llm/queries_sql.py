"""DuckDB reference SQL for the corpus queries, limited to columns that do not depend on a model or random sampling."""

_LOWER = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = (
    rf"regexp_extract_all({_LOWER.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WINDOWS = "[array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
wanted AS (
    SELECT item_id, width, unnest({_WINDOWS}) AS phrase
    FROM items WHERE width > 0),
offered AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest({_WINDOWS}) AS phrase
    FROM docs, (SELECT DISTINCT width FROM wanted)),
hit AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM offered JOIN wanted USING (phrase)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hit GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

URL_RULE_MATCHES = f"""
WITH urls AS (
    SELECT page_id, {_LOWER.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
rules(site, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/'))
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM urls LEFT JOIN rules ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, prefix)
GROUP BY ALL
"""

SOURCE_SIZES = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM sized
"""

LICENSE_FAMILY_PLACES = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
found AS (
    SELECT doc_id, len(words) AS n_words, [
        {{'place': i - 1, 'label': if(words[i] = 'general', 'gpl', words[i])}} FOR i IN range(1, len(words))
        IF words[i] IN ('mit', 'apache') AND words[i + 1] = 'license'
            OR words[i] = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license'] AS hits
    FROM docs)
SELECT doc_id, n_words, len(hits) AS n_base, hits[1].place AS first_word, hits[-1].place AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([hit.label FOR hit IN hits])), ','), '') AS base_labels
FROM found
"""
