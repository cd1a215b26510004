-- $1 with the name score of its keys a and b.
WITH best AS (
    SELECT
        a, b,
        coalesce(max(ratio) FILTER (kind = 'set'), 0e0) AS token_set,
        max(ratio) FILTER (kind = 'sort') AS token_sort,
        max(ratio) FILTER (kind = 'partial') AS partial_score
    FROM @ratios(@comparisons($1))
    GROUP BY a, b
)
SELECT *, (token_set * 0.5e0 + token_sort * 0.3e0) + partial_score * 0.2e0 AS score FROM $1 JOIN best USING (a, b)
