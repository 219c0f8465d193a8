-- uses: access_history, published_entitlements
WITH earlier AS (
    SELECT broker, project, username, [x FOR x IN string_split(rights, ';') IF x <> ''] AS had
    FROM access_history
    WHERE valid_to IS NULL
), today AS (
    SELECT broker, project_key AS project, rtrim(username, '?') AS username,
        list_sort(list_distinct(flatten(list(held)))) AS has
    FROM published_entitlements
    GROUP BY 1, 2, 3
)
SELECT broker, project, username,
    CASE WHEN had IS NULL THEN 'added' WHEN has IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(array_to_string([x FOR x IN has IF list_contains(had, x) IS NOT TRUE], ';'), '') AS gained,
    coalesce(array_to_string([x FOR x IN had IF list_contains(has, x) IS NOT TRUE], ';'), '') AS lost
FROM earlier FULL JOIN today USING (broker, project, username)
WHERE had IS DISTINCT FROM has
