-- Every pair of project and matching registry rule.
-- uses: load_contact_registry
SELECT p.*, rule_order, prefix, product, approvers,
    CASE WHEN prefix IS NOT NULL AND releases <> '' AND NOT list_bool_or(
        [contains(lower(trim(project, :blanks)), x) FOR x IN string_split(releases, ';')]
    ) THEN 'inactive' ELSE status END AS status
FROM projects p
JOIN load_contact_registry ON broker_family = split_part(lower(broker), '_', 1)
WHERE prefix IS NULL OR starts_with(lower(trim(project, :blanks)), prefix)
