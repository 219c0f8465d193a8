-- uses: process_rules, project_states
SELECT DISTINCT broker, process_id, user_id
FROM process_rules JOIN project_states USING (broker, state_id)
WHERE rule_id IS NOT NULL
