SELECT DISTINCT m.broker, p.project_id, m.user_id, m.group_id, access
FROM memberships m
JOIN accounts USING (broker, user_id)
JOIN (
    SELECT *, 'SECURE' AS access FROM access_entries WHERE can_secure = 'Y'
    UNION ALL SELECT *, 'ADMIN' FROM access_entries WHERE can_update = 'Y'
) e ON e.broker = m.broker AND e.group_id = m.group_id
JOIN projects p ON p.broker = e.broker AND p.project_id = e.project_id
WHERE entry_kind = 'project' AND is_disabled = 'N' AND is_active = 'Y'
