-- uses: effective_grants
SELECT * EXCLUDE (app) FROM effective_grants WHERE rule_id IN (9, 11, 13, 15)
