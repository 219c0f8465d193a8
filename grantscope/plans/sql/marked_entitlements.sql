-- uses: assigned_entitlements, unmapped_users
SELECT e.* REPLACE (e.username || CASE WHEN live_rows > 0 THEN '?' ELSE '' END AS username),
    app_instance
FROM assigned_entitlements e
LEFT JOIN unmapped_users u ON u.broker = e.broker AND u.username = e.username
LEFT JOIN brokers b ON b.broker = e.broker
