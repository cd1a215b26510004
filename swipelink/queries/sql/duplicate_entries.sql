SELECT entry_id, min(original_id) AS duplicate_of, arg_min(score, original_id) AS score, count(*) AS originals
FROM @scored(@entries_at_one_desk)
WHERE score >= 90
GROUP BY entry_id
