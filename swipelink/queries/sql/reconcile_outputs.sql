SELECT
    entry_day,
    count(*) FILTER (kind = 'entry') AS eligible_entries,
    count(*) FILTER (kind = 'daily') AS daily_rows,
    count(*) FILTER (kind = 'audit') AS audit_rows,
    count(*) FILTER (kind = 'entry' AND amiss) AS missing_entries,
    count(*) FILTER (kind = 'daily' AND amiss) AS untraced_cards,
    count(*) FILTER (kind = 'audit' AND amiss) AS unapplied_matches,
    NOT bool_or(amiss) AS in_step
FROM (
    SELECT entry_day, 'entry' AS kind,
        NOT EXISTS (FROM @winter_daily d WHERE d.entry_id = e.entry_id AND d.entry_day = e.entry_day) AS amiss
    FROM @entries e
    UNION ALL
    SELECT entry_day, 'daily', card_no IS NOT NULL AND NOT EXISTS (
        FROM @match_audit a
        WHERE a.entry_name = d.name AND a.entry_datetime = d.entry_datetime AND a.card_no = d.card_no
    )
    FROM @winter_daily d
    UNION ALL
    SELECT entry_day::DATE, 'audit', NOT EXISTS (
        FROM @winter_daily d
        WHERE a.entry_name = d.name AND a.entry_datetime = d.entry_datetime AND a.card_no IS NOT DISTINCT FROM d.card_no
    )
    FROM @match_audit a
)
GROUP BY entry_day
