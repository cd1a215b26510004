SELECT entry_id, visit_id, a AS entry_key, b AS visit_key, token_sort FROM @scored(@reviewed_names)
