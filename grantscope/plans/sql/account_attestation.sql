SELECT broker, realname, username, is_external, is_disabled FROM accounts WHERE is_disabled = 'N'
