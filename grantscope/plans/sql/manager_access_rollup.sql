-- uses: superiors, held_rights
SELECT superior AS manager, count(DISTINCT account) FILTER (steps = 1) AS direct_reports,
    count(DISTINCT account) AS all_reports, count(username) AS entitlements,
    count(*) FILTER (is_privileged) AS privileged
FROM superiors LEFT JOIN held_rights ON username = account
WHERE steps > 0
GROUP BY superior
