SELECT * FROM accounts WHERE is_disabled = 'N'
