-- uses: collapse_entitlements
SELECT broker, project, username, group_names,
    CASE WHEN length(head || tail) <= 255 THEN head || tail ELSE head END AS user_attributes
FROM (
    SELECT *, 'external=' || is_external || ';access=' || access AS head, ';group=' || group_names AS tail
    FROM collapse_entitlements
)
