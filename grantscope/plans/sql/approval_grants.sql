-- uses: effective_grants
SELECT * EXCLUDE (app) FROM effective_grants WHERE rule_id = 14
