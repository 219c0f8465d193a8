-- uses: group_members
SELECT DISTINCT m.broker, p.project, m.username
FROM group_members m
JOIN access_entries e ON e.broker = m.broker AND e.group_id = m.group_id
JOIN projects p ON p.broker = e.broker AND p.project_id = e.project_id
SEMI JOIN (
    SELECT broker, lower(username) AS username
    FROM memberships JOIN accounts USING (broker, user_id) JOIN user_groups USING (broker, group_id)
    WHERE lower(rtrim(group_name, ' ')) = 'cm administrator'
) a ON a.broker = m.broker AND a.username = m.username
WHERE entry_kind = 'project' AND can_secure = 'Y' AND is_active = 'Y' AND rtrim(project, ' ') <> ''
