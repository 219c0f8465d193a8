-- uses: published_entitlements
SELECT if(contact_email = '', 'Unknown', lower(split_part(contact_email, '@', 1))) AS reviewer,
    count(*) AS entitlements, count(DISTINCT (broker, project_key)) AS project_count,
    count(DISTINCT username) AS user_count, count(*) FILTER (is_privileged) AS privileged,
    count(*) FILTER (ends_with(username, '?')) AS unmapped
FROM published_entitlements
GROUP BY reviewer
