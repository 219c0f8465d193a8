-- uses: project_states
WITH powers AS (
    SELECT broker, group_id, group_name, array_to_string(list_sort(list_distinct(list_concat(
        CASE WHEN lower(rtrim(group_name, ' ')) = 'administrator'
            THEN ['SECURE', 'ADMIN', 'UPDATE', 'READ', 'UDP', 'VIEW', 'PROMOTE'] END,
        CASE WHEN sys_secure = 'Y' THEN ['SECURE'] END,
        CASE WHEN 'Y' IN (sys_admin_project, sys_admin_user) THEN ['ADMIN'] END,
        CASE WHEN 'Y' IN (sys_view_project, sys_admin_user) THEN ['VIEW'] END
    ))), ';') AS rights
    FROM user_groups
)
SELECT DISTINCT broker, project_id, group_id, group_name, rights
FROM powers JOIN project_states USING (broker)
WHERE project_id > 0 AND rights <> ''
