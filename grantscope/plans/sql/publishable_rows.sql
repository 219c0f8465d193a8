-- uses: assigned_entitlements
SELECT broker, project, username, product, contact, access
FROM assigned_entitlements
WHERE status NOT IN ('inactive', 'exempt')
