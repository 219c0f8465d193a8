-- uses: assigned_entitlements
SELECT broker, project, username, status = 'inactive' AS retired FROM assigned_entitlements
