-- uses: assign_contacts, active_projects
SELECT broker, project_id, contact, CASE WHEN contact = '' THEN '' ELSE array_to_string([
    CASE WHEN lower(x) = 'fallback' THEN 'access-desk' ELSE x END || '@example.org'
    FOR x IN string_split(contact, ';')
], ';') END AS contact_email
FROM assign_contacts SEMI JOIN active_projects USING (broker, project_id)
WHERE status NOT IN ('inactive', 'exempt')
