-- uses: effective_grants
WITH tidy AS (
    SELECT broker, access, trim(project, :blanks) AS project, trim(username, :blanks) AS username,
        trim(coalesce(is_external, ''), :blanks) AS is_external,
        trim(coalesce(realname, ''), :blanks) AS realname, trim(group_name, :blanks) AS group_name
    FROM effective_grants
)
SELECT *, lower(project) AS project_key, row_number() OVER (
    PARTITION BY broker, lower(project), username
    ORDER BY access, group_name, project, realname, is_external
) AS place
FROM tidy
