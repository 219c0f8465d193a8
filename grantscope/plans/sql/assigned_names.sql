-- The assignment of each project name in a broker.
-- uses: assign_contacts
SELECT DISTINCT broker, lower(trim(project, :blanks)) AS project_key, product, status, contact
FROM assign_contacts
