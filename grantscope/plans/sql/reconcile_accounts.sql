-- uses: orphan_accounts
SELECT broker, user_id, username, realname, 'disable' AS action
FROM accounts a
SEMI JOIN orphan_accounts o ON o.broker = a.broker AND lower(o.username) = lower(a.username)
WHERE is_disabled = 'N'
