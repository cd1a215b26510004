SELECT c.*, matched_lounge
FROM @candidates c JOIN @located(@entries, @visits) USING (entry_id)
WHERE visit_site != '' AND visit_site = matched_lounge
