SELECT
    entry_date_only AS entry_day, count(*) AS rows_written, count(score) AS matches,
    count(link.card_no) AS rows_with_card, count(nullif(matched_lounge, '')) AS rows_with_site,
    (SELECT count(*) FROM @matches) AS total_matches
FROM @linked(@entries, @visits) link LEFT JOIN @matches USING (entry_id)
GROUP BY entry_date_only
