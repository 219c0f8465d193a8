SELECT DISTINCT account FROM directory_accounts WHERE account IS NOT NULL
