-- Every rule that an account meets through a group in a state, with ids and names.
-- uses: group_members, project_states, process_rules
WITH group_rules AS (
    SELECT broker, state_id, group_id, unnest([
        CASE WHEN lower(rtrim(group_name, ' ')) = 'administrator' THEN 1 END,
        CASE WHEN sys_secure = 'Y' THEN 2 END,
        CASE WHEN 'Y' IN (sys_admin_project, sys_admin_user) THEN 3 END,
        CASE WHEN 'Y' IN (sys_view_project, sys_admin_user) THEN 4 END
    ]) AS rule_id
    FROM user_groups JOIN project_states USING (broker)
    WHERE project_id > 0 AND (lower(rtrim(group_name, ' ')) = 'administrator'
        OR 'Y' IN (sys_secure, sys_admin_project, sys_admin_user, sys_view_project))
    UNION ALL
    SELECT broker, s.state_id, group_id, unnest([
        CASE WHEN can_secure = 'Y' THEN 5 END,
        CASE WHEN can_update = 'Y' THEN 6 END,
        CASE WHEN 'Y' IN (can_secure, can_update, can_view, can_execute) THEN 7 END
    ])
    FROM access_entries JOIN project_states s USING (broker, project_id)
    WHERE entry_kind = 'project'
    UNION ALL
    SELECT broker, state_id, group_id, 8
    FROM access_entries
    WHERE entry_kind = 'state' AND can_update = 'Y'
), member_rules AS (
    SELECT broker, state_id, group_id, user_id, rule_id
    FROM group_rules JOIN group_members USING (broker, group_id)
    UNION ALL
    SELECT broker, state_id, group_id, user_id, rule_id FROM process_rules
)
SELECT *, [
    'SECURE,ADMIN,UPDATE,READ,UDP,VIEW,PROMOTE', 'SECURE', 'ADMIN', 'VIEW', 'SECURE', 'ADMIN',
    'VIEW', 'ADMIN', 'READ', 'READ', 'UPDATE', 'UPDATE', 'PROMOTE', 'APPROVE', 'UDP'
][rule_id] AS access
FROM member_rules
JOIN project_states USING (broker, state_id)
JOIN group_members USING (broker, group_id, user_id)
WHERE rule_id IS NOT NULL
