-- uses: held_rights, assigned_names
SELECT * FROM held_rights JOIN assigned_names USING (broker, project_key)
