-- uses: resolve_managers
SELECT account, min(manager_account) FILTER (manager_account <> account) AS manager
FROM resolve_managers
GROUP BY account
