-- uses: assigned_entitlements
SELECT broker, project, username, access, product,
    coalesce([x FOR x IN string_split(lower(contact), ';') IF x <> username][1], 'fallback') AS alternate
FROM assigned_entitlements
WHERE status = 'active' AND username = split_part(lower(contact), ';', 1)
