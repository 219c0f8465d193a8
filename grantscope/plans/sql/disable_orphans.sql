-- uses: reconcile_accounts
SELECT broker, user_id, a.username, a.realname, is_external,
    if(action = 'disable', 'Y', a.is_disabled) AS is_disabled
FROM accounts a LEFT JOIN reconcile_accounts USING (broker, user_id)
