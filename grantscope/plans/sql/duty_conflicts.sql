-- uses: effective_grants_by_state
WITH by_group AS (
    SELECT broker, lower(trim(project, :blanks)) AS project,
        lower(trim(state_name, :blanks)) AS state_name, trim(username, :blanks) AS username,
        group_name, flatten(list(string_split(access, ','))) AS held
    FROM effective_grants_by_state
    GROUP BY 1, 2, 3, 4, 5
)
SELECT broker, project, state_name, username, bool_or(list_contains(held, 'PROMOTE')) AS can_promote,
    bool_or(list_has_all(held, ['UPDATE', 'APPROVE'])) AS single_group
FROM by_group
GROUP BY ALL
HAVING list_has_all(flatten(list(held)), ['UPDATE', 'APPROVE'])
