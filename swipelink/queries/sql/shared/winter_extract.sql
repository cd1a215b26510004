SELECT * FROM $1 WHERE loaded_at < '2025-12-01'
