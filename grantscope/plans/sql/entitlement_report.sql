-- uses: marked_entitlements
SELECT CASE WHEN status = 'inactive' THEN '' ELSE 'SCM' END AS app, app_instance, broker, product,
    project, state_name, contact, username, is_external, realname, access, group_names
FROM marked_entitlements
