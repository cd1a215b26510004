WITH settings AS (
    SELECT x::INT AS set_tenths, y::INT AS sort_tenths, (10 - x - y)::INT AS partial_tenths, t::INT AS threshold
    FROM range(11) a (x), range(11) b (y), range(101) c (t)
    WHERE x + y <= 10
),
trials AS (
    SELECT
        settings.*, entry_id % 5 = 0 AS held_out, same_person::INT AS truth,
        ((token_set * (set_tenths / 10e0) + token_sort * (sort_tenths / 10e0)) + partial_score * (partial_tenths / 10e0)
            >= threshold)::INT AS accepted
    FROM settings LEFT JOIN @labelled ON true
),
curves AS (
    SELECT
        set_tenths, sort_tenths, partial_tenths, threshold,
        coalesce(
            2 * sum(accepted * truth) FILTER (NOT held_out) / nullif(sum(accepted + truth) FILTER (NOT held_out), 0), 0
        ) AS train_f1,
        coalesce(
            2 * sum(accepted * truth) FILTER (held_out) / nullif(sum(accepted + truth) FILTER (held_out), 0), 0
        ) AS test_f1
    FROM trials
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY train_f1 DESC, set_tenths DESC, sort_tenths DESC) = 1 AS is_best
FROM (SELECT DISTINCT ON (set_tenths, sort_tenths) * FROM curves ORDER BY train_f1 DESC, threshold)
