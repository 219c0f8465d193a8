-- uses: registry_claims
SELECT broker, project_id, p.project, rule_order, coalesce(c.product, '') AS product,
    coalesce(c.status, 'unassigned') AS status,
    CASE WHEN c.status = 'active' THEN approvers ELSE coalesce(c.status, '') END AS contact
FROM projects p LEFT JOIN registry_claims c USING (broker, project_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY broker, project_id
    ORDER BY CASE WHEN prefix IS NOT NULL THEN rule_order END DESC NULLS LAST, rule_order
)
