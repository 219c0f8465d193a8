-- uses: reconcile_accounts
SELECT * FROM reconcile_accounts
UNION ALL
SELECT broker, user_id, a.username, a.realname, 'purge'
FROM accounts a LEFT JOIN reconcile_accounts USING (broker, user_id)
WHERE is_external = 'Y' AND (is_disabled = 'Y' OR action = 'disable')
