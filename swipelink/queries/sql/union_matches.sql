SELECT * FROM @match_audit
