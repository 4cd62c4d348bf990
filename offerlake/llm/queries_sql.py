"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x20\x09-\x0D]+')"
_NORMALISED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# Compute the CRC-32 of the id's decimal digits, one bit at a time.
_ID_BITS_SQL = """flatten([[(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)]
    FOR digit IN string_split(doc_id::VARCHAR, '')])"""
_ID_CRC_SQL = f"""xor(4294967295, list_reduce([4294967295] || {_ID_BITS_SQL},
    lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384)))"""

UNIGRAM_SCORES_SQL = f"""
WITH folded AS (SELECT doc_id, text, {_ID_CRC_SQL} % 5 = 1 AS held_out FROM documents),
tokens AS (SELECT doc_id, held_out, unnest({_WHITESPACE_TOKENS_SQL} || [' ']) AS token FROM folded),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5)
        / (SELECT coalesce(sum(seen), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

BENCHMARK_HITS_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALISED_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS own
    FROM (SELECT *, least(len(words), 13) AS width FROM items) WHERE width > 0
),
texts AS (SELECT doc_id, {_NORMALISED_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, width, unnest(range(1, len(words) + 1)) AS place,
        unnest([words[first:first + width - 1] FOR first IN range(1, len(words) + 1)]) AS own
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM places JOIN windows USING (own, width)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
