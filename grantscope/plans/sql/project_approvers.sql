-- The active projects under review, with their lower-cased approvers.
-- uses: assign_contacts
SELECT broker, project_id, string_split(lower(contact), ';') AS approvers
FROM assign_contacts JOIN projects USING (broker, project_id)
WHERE is_active = 'Y' AND status = 'active'
