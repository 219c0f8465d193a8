-- uses: load_contact_registry, registry_claims, assign_contacts
WITH counted AS (
    SELECT DISTINCT rule_order, product,
        (SELECT count(DISTINCT (broker, project_id)) FROM registry_claims c
            WHERE c.rule_order = r.rule_order AND is_active = 'Y') AS projects_matched,
        (SELECT count(*) FROM assign_contacts a JOIN projects USING (broker, project_id)
            WHERE a.rule_order = r.rule_order AND is_active = 'Y') AS projects_won
    FROM load_contact_registry r
)
SELECT *, CASE WHEN projects_matched = 0 THEN 'unused'
    WHEN projects_won = 0 THEN 'shadowed' ELSE 'effective' END AS verdict
FROM counted
