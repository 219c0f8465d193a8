-- Entitlements with their rights as a list.
-- uses: collapse_entitlements
SELECT *, lower(project) AS project_key, string_split(access, ';') AS held,
    list_has_any(held, ['ADMIN', 'SECURE']) AS is_privileged
FROM collapse_entitlements
