-- uses: assigned_entitlements
SELECT CASE grouping(b, p) WHEN 0 THEN 'product' WHEN 1 THEN 'broker' ELSE 'all' END AS grain,
    coalesce(b, '') AS broker, coalesce(p, '') AS product, access_right, count(*) AS entitlements,
    count(DISTINCT username) AS user_count, count(DISTINCT place) AS project_count
FROM (
    SELECT broker AS b, product AS p, (broker, project_key) AS place, username,
        unnest(held) AS access_right
    FROM assigned_entitlements
)
GROUP BY access_right, ROLLUP (b, p)
