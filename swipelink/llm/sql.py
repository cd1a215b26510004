"""DuckDB reference SQL for the exactly specified columns of the corpus queries, used to test the Spark versions."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
# DuckDB has no CRC-32 function, so compute it bit by bit over the digits of the id.
_ID_CRC32_SQL = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384), 4294967295
))"""

WORD_LIKELIHOOD_SQL = f"""
WITH folded AS MATERIALIZED (
    SELECT doc_id, text, {_ID_CRC32_SQL} % 5 = 1 AS held_out FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL.format(_LOWER_CASE_SQL)}, ' end')) AS token FROM folded
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5e0) / (total + 0.5e0 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, total
"""

TEXT_METRICS_SQL = f"""
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format("body")} AS words,
        [line FOR line IN string_split(body, chr(10)) IF len({_WORDS_SQL.format("line")}) > 0] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS repeats FROM repeated, range(3) AS shifts(shift) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM cut LEFT JOIN covered USING (doc_id)
"""
