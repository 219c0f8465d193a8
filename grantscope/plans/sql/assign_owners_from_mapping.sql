-- uses: load_contact_mapping
SELECT broker, project_id, project, rule_order, coalesce(r.status, 'unassigned') AS status,
    CASE WHEN r.status = 'active' THEN approvers ELSE coalesce(r.status, '') END AS contact
FROM projects
LEFT JOIN load_contact_mapping r ON broker_family = split_part(lower(broker), '_', 1)
    AND starts_with(lower(trim(project, :blanks)), coalesce(prefix, ''))
QUALIFY 1 = row_number() OVER (
    PARTITION BY broker, project_id
    ORDER BY CASE WHEN prefix IS NOT NULL THEN rule_order END DESC NULLS LAST, rule_order
)
