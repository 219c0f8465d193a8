-- The pairs of project and right that each group gives each of its members.
-- uses: state_grants
SELECT DISTINCT broker, user_id, group_id, project_id, unnest(string_split(access, ',')) AS access_right
FROM state_grants
