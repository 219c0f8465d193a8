SELECT DISTINCT m.broker, m.user_id, p.project_id, p.is_active
FROM memberships m
JOIN accounts USING (broker, user_id)
JOIN access_entries e ON e.broker = m.broker AND e.group_id = m.group_id
JOIN projects p ON p.broker = e.broker AND p.project_id = e.project_id
WHERE entry_kind = 'project' AND can_execute = 'Y'
