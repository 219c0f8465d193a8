-- uses: registry_claims
SELECT broker, project_id, project, rule_order, prefix, product, status FROM registry_claims
