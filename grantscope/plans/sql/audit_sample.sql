-- uses: assigned_entitlements
SELECT broker, project, username, product, access,
    count(*) OVER (PARTITION BY broker, product) AS stratum_size
FROM assigned_entitlements
QUALIFY (stratum_size + 19) // 20 >= row_number() OVER (
    PARTITION BY broker, product
    ORDER BY sha256(broker || '|' || project_key || '|' || username), project_key
)
