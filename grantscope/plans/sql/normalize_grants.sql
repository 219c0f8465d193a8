-- uses: trimmed_grants
SELECT DISTINCT broker, project, '***All***' AS state_name, username, is_external, realname,
    replace(group_name, ',', ';') AS group_name, replace(access, ',', ';') AS access
FROM trimmed_grants
