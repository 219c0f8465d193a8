SELECT broker, project_id, project FROM projects WHERE is_active = 'Y'
