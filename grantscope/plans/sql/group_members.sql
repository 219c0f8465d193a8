SELECT DISTINCT broker, group_id, user_id, group_name, lower(username) AS username, is_external, realname
FROM memberships
JOIN user_groups USING (broker, group_id)
JOIN accounts USING (broker, user_id)
WHERE is_disabled = 'N'
