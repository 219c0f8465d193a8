SELECT lower(account) AS account FROM directory_accounts WHERE account IS NOT NULL
UNION SELECT 'fallback'
