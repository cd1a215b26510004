WITH each_entry AS (
    SELECT entry_id, date_trunc('hour', e.entry_datetime) AS hour_start, count(visit_id) AS candidates
    FROM @entries e LEFT JOIN @band_pairs(@entries, @visits) USING (entry_id)
    WHERE e.matchable
    GROUP BY ALL
)
SELECT
    hour_start, count(*) AS entries, sum(candidates)::BIGINT AS pairs, max(candidates) AS max_candidates,
    count(*) FILTER (candidates = 0) AS entries_without
FROM each_entry
GROUP BY ALL
