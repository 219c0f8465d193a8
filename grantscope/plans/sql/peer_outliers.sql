-- uses: held_rights, departments
SELECT broker, project, username, access, department, department_size,
    count(*) OVER (PARTITION BY broker, project_key) AS project_users
FROM held_rights
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY department) AS department_size FROM departments)
    USING (username)
QUALIFY department_size >= 10 AND count(*) OVER (PARTITION BY broker, project_key, department) = 1
