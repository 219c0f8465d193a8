SELECT broker, project_id, project, state_id, state_name
FROM lifecycle_states
JOIN projects USING (broker, project_id)
WHERE is_active = 'Y'
