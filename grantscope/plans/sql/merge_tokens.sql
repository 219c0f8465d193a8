-- uses: trimmed_grants, collapse_entitlements
WITH lists AS (
    SELECT broker, project_key, username, list(replace(group_name, ',', ';') ORDER BY place) AS texts
    FROM trimmed_grants
    GROUP BY ALL
), legacy AS (
    SELECT *, list_reduce(
        [texts[1]] || flatten(list_transform(texts[2:], lambda t: string_split(t, ';'))),
        lambda so_far, token: CASE
            WHEN contains(so_far, token) THEN so_far
            WHEN so_far = '' THEN token
            ELSE so_far || ';' || token END
    ) AS legacy_groups
    FROM lists
)
SELECT e.broker, e.project, e.username, group_names, legacy_groups
FROM collapse_entitlements e
JOIN legacy l ON l.broker = e.broker AND l.project_key = lower(e.project) AND l.username = e.username
