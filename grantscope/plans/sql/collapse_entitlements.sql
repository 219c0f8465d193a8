-- uses: trimmed_grants
WITH merged AS (
    SELECT broker, username, arg_max(project, place) AS project,
        arg_max(is_external, place) AS is_external, arg_max(realname, place) AS realname,
        regexp_split_to_array(string_agg(access, ';' ORDER BY place), '[,;]') AS rights,
        regexp_split_to_array(string_agg(group_name, ';' ORDER BY place), '[,;]') AS teams
    FROM trimmed_grants
    GROUP BY broker, project_key, username
)
SELECT broker, project, '***All***' AS state_name, username, is_external, realname,
    array_to_string(list_filter(rights, lambda x, i: list_position(rights, x) = i), ';') AS access,
    coalesce(array_to_string(
        list_filter(teams, lambda x, i: x <> '' AND list_position(teams, x) = i), ';'
    ), '') AS group_names
FROM merged
