SELECT entry_id, visit_id, score FROM @winners(@candidates) WHERE score > 0
