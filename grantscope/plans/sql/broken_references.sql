WITH links AS (
    SELECT 'memberships' AS table_name, broker, column_name, id
    FROM memberships UNPIVOT (id FOR column_name IN (user_id, group_id))
    UNION ALL SELECT 'lifecycle_states', broker, 'project_id', project_id FROM lifecycle_states
    UNION ALL SELECT 'state_processes', broker, 'state_id', state_id FROM state_processes
    UNION ALL SELECT 'access_entries', broker, column_name, id
    FROM access_entries UNPIVOT (id FOR column_name IN (project_id, state_id, process_id, group_id, user_id))
), targets AS (
    SELECT broker, 'user_id' AS column_name, user_id AS id FROM accounts
    UNION ALL SELECT broker, 'group_id', group_id FROM user_groups
    UNION ALL SELECT broker, 'project_id', project_id FROM projects
    UNION ALL SELECT broker, 'state_id', state_id FROM lifecycle_states
    UNION ALL SELECT broker, 'process_id', process_id FROM state_processes
)
SELECT table_name, column_name, broker, id AS missing_id, count(*) AS row_count
FROM links ANTI JOIN targets USING (broker, column_name, id)
GROUP BY ALL
