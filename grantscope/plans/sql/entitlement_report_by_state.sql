-- uses: effective_grants_by_state, assigned_names, unmapped_users
WITH tidy AS (
    SELECT broker, access, trim(project, :blanks) AS project, trim(username, :blanks) AS username,
        trim(state_name, :blanks) AS state_name, trim(group_name, :blanks) AS group_name,
        trim(coalesce(is_external, ''), :blanks) AS is_external,
        trim(coalesce(realname, ''), :blanks) AS realname
    FROM effective_grants_by_state
), placed AS (
    SELECT *, lower(project) AS project_key, lower(state_name) AS state_key, row_number() OVER (
        ORDER BY access, group_name, project, realname, is_external, state_name
    ) AS place
    FROM tidy
), merged AS (
    SELECT broker, project_key, username, arg_max(project, place) AS project,
        arg_max(state_name, place) AS state_name, arg_max(is_external, place) AS is_external,
        arg_max(realname, place) AS realname,
        regexp_split_to_array(string_agg(access, ';' ORDER BY place), '[,;]') AS rights,
        regexp_split_to_array(string_agg(group_name, ';' ORDER BY place), '[,;]') AS teams
    FROM placed
    GROUP BY broker, project_key, state_key, username
)
SELECT CASE WHEN status = 'inactive' THEN '' ELSE 'SCM' END AS app, app_instance, broker, product,
    project, state_name, contact,
    username || CASE WHEN live_rows > 0 THEN '?' ELSE '' END AS username, is_external, realname,
    array_to_string(list_filter(rights, lambda x, i: list_position(rights, x) = i), ';') AS access,
    coalesce(array_to_string(
        list_filter(teams, lambda x, i: x <> '' AND list_position(teams, x) = i), ';'
    ), '') AS group_names
FROM merged
JOIN assigned_names USING (broker, project_key)
LEFT JOIN unmapped_users USING (broker, username)
LEFT JOIN brokers USING (broker)
