-- uses: assigned_entitlements
WITH judged AS (
    SELECT *, coalesce(is_active = 'Y', false) AND EXISTS (
        SELECT 1 FROM assigned_entitlements e
        WHERE e.broker = p.broker AND project_key = lower(trim(p.project, :blanks))
            AND status = 'inactive'
    ) AS retired
    FROM projects p
)
SELECT * REPLACE (CASE WHEN retired THEN 'N' ELSE is_active END AS is_active) FROM judged
