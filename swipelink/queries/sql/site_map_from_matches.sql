SELECT
    entry_site AS site_key, visit_site AS visit_site_key, count(*) AS votes,
    (sum(count(*)) OVER (PARTITION BY entry_site))::BIGINT AS total_votes, votes / total_votes AS vote_share
FROM @matches
WHERE score >= 90 AND entry_site != '' AND visit_site != ''
GROUP BY entry_site, visit_site
QUALIFY row_number() OVER (PARTITION BY entry_site ORDER BY votes DESC, visit_site) = 1
