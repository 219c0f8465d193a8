-- uses: state_grants, execute_access
SELECT broker, project_id, user_id, string_agg(DISTINCT access, ';' ORDER BY access) AS rights,
    NOT EXISTS (
        SELECT 1 FROM execute_access x
        WHERE x.broker = g.broker AND x.user_id = g.user_id AND is_active = 'Y'
    ) AS only_inactive
FROM state_grants g ANTI JOIN execute_access USING (broker, project_id, user_id)
WHERE rule_id >= 9
GROUP BY broker, project_id, user_id
