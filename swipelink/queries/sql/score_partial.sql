SELECT entry_id, visit_id, a AS entry_key, b AS visit_key, partial_score FROM @scored(@reviewed_names)
