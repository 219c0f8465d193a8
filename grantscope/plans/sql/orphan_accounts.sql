WITH logins AS (
    SELECT *, CASE WHEN lower(username) = 'svcrelay' THEN 'SvcRelay' ELSE username END AS login
    FROM accounts
    WHERE is_disabled = 'N' AND is_external = 'Y'
)
SELECT broker, user_id, username, realname
FROM logins
WHERE NOT EXISTS (SELECT 1 FROM directory_accounts WHERE account = login)
    AND NOT EXISTS (SELECT 1 FROM directory_accounts WHERE account = lower(login))
