WITH split AS (
    SELECT
        same_person,
        list_distinct(regexp_extract_all(a, '[^ ]+')) AS words_a,
        list_distinct(regexp_extract_all(b, '[^ ]+')) AS words_b,
        list_filter(words_a, lambda word: word NOT IN words_b) AS only_a,
        list_filter(words_b, lambda word: word NOT IN words_a) AS only_b
    FROM @reviewed_names
)
SELECT
    least(only_a[1], only_b[1]) AS word_a, greatest(only_a[1], only_b[1]) AS word_b,
    count(*) FILTER (same_person) AS same_pairs, count(*) FILTER (NOT same_person) AS other_pairs,
    (same_pairs + 1) / (same_pairs + other_pairs + 2) AS confidence
FROM split
WHERE len(only_a) = 1 AND len(only_b) = 1 AND len(words_a) > 1
GROUP BY word_a, word_b
HAVING same_pairs > 0
