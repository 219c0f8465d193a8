SELECT * FROM stored_feed WHERE application = 'SCM' AND starts_with(lower(app_instance), 'prod-')
