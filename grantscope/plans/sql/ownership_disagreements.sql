-- uses: assign_contacts, assign_owners_from_mapping
SELECT broker, project_id, p.project,
    CASE WHEN r.status = 'unassigned' AND m.status = 'unassigned' THEN NULL
        WHEN m.status = 'unassigned' THEN 'registry_only'
        WHEN r.status = 'unassigned' THEN 'mapping_only'
        WHEN (r.status = 'inactive') <> (m.status = 'inactive') THEN 'lifecycle'
        WHEN r.status = 'active' AND m.status = 'active'
            AND NOT list_contains(string_split(lower(r.contact), ';'), lower(m.contact)) THEN 'owner'
    END AS kind,
    r.contact AS registry_contact, m.contact AS mapping_contact
FROM projects p
JOIN assign_contacts r USING (broker, project_id)
JOIN assign_owners_from_mapping m USING (broker, project_id)
WHERE is_active = 'Y' AND kind IS NOT NULL
