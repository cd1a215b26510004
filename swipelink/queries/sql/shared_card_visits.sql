SELECT visit_id, card_no, a AS person_key, b AS holder_key, score FROM @scored(@swipes_and_holders) WHERE score < 62
