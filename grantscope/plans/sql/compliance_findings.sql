-- uses: load_contact_registry, assigned_entitlements
WITH reported AS (
    SELECT *, split_part(lower(broker), '_', 1) AS broker_family FROM assigned_entitlements
)
SELECT 'product_without_contact' AS kind, broker_family, product, '' AS project,
    'The product ' || product || ' names no approver, so the fallback reviews it.' AS message
FROM load_contact_registry SEMI JOIN reported USING (broker_family)
WHERE uses_fallback
UNION
SELECT 'broker_without_contact', broker_family, '', '',
    'No contact rule covers any project of the broker ' || broker_family || '.'
FROM reported
GROUP BY broker, broker_family
HAVING bool_and(status = 'unassigned')
UNION
SELECT 'project_retired', broker_family, product, project_key,
    'The project ' || project_key || ' of the broker ' || broker_family
        || ' has reached its end of life and was retired.'
FROM reported
WHERE status = 'inactive'
