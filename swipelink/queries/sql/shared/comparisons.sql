-- Every two texts that the three similarities compare, for the distinct keys a and b in $1.
WITH split AS (
    SELECT DISTINCT
        a, b, list_sort(regexp_extract_all(a, '[^ ]+')) AS words_a, list_sort(regexp_extract_all(b, '[^ ]+')) AS words_b
    FROM $1
),
rewritten AS (
    SELECT
        *,
        list_sort(list_intersect(words_a, words_b)) AS shared,
        shared || list_sort(list_distinct(list_filter(words_a, lambda word: word NOT IN words_b))) AS set_a,
        shared || list_sort(list_distinct(list_filter(words_b, lambda word: word NOT IN words_a))) AS set_b
    FROM split
    WHERE a != '' AND b != ''
),
word_lists AS (
    SELECT a, b, 'sort' AS kind, words_a AS x, words_b AS y FROM split
    UNION ALL SELECT a, b, 'set', unnest([set_a, shared, shared]), unnest([set_b, set_a, set_b]) FROM rewritten
),
directions AS (
    SELECT a, b, a AS short, b AS long FROM split WHERE length(a) <= length(b)
    UNION ALL SELECT a, b, b, a FROM split WHERE length(b) <= length(a)
),
starts AS (
    SELECT
        *, unnest(if(contains(long, short), [instr(long, short)], range(2 - length(short), length(long) + 1))) AS start
    FROM directions
)
SELECT a, b, kind, coalesce(array_to_string(x, ' '), '') AS x, coalesce(array_to_string(y, ' '), '') AS y
FROM word_lists
UNION ALL
SELECT a, b, 'partial', short, if(short = '', long, long[greatest(start, 1):start + length(short) - 1]) FROM starts
