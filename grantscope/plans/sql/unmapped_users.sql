-- uses: assigned_entitlements
SELECT broker, username, count(*) FILTER (status <> 'inactive') AS live_rows,
    count(*) FILTER (status = 'inactive') AS retired_rows, bool_or(is_external = 'Y') AS any_external
FROM assigned_entitlements ANTI JOIN directory_accounts ON account = username
WHERE NOT ends_with(username, '?')
GROUP BY broker, username
HAVING live_rows > 0
