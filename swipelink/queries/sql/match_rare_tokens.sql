WITH counts AS (
    SELECT word, count(*) AS visits
    FROM (SELECT unnest(list_distinct(regexp_extract_all(person_key, '[^ ]+'))) AS word FROM @visits)
    GROUP BY word
),
pair_words AS (
    SELECT entry_id, visit_id, card_no, a, b, unnest(list_distinct(regexp_extract_all(a || ' ' || b, '[^ ]+'))) AS word
    FROM @band_pairs(@entries, @visits)
),
weighted AS (
    SELECT
        *,
        ln(((SELECT count(*) FROM @visits) + 2) / (coalesce(visits, 0) + 1)) AS weight,
        list_contains(string_split(a, ' '), word) AND list_contains(string_split(b, ' '), word) AS in_both
    FROM pair_words LEFT JOIN counts USING (word)
)
SELECT entry_id, visit_id, round(sum(weight) FILTER (in_both) / sum(weight), 6) AS similarity, card_no
FROM weighted
GROUP BY entry_id, visit_id, card_no
HAVING similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY similarity DESC, visit_id) = 1
