-- uses: state_grants
SELECT DISTINCT 'SCM' AS app, rule_id, broker, project, username, is_external, realname, group_name, access
FROM state_grants
