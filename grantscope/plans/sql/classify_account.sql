-- uses: campaign_scope
SELECT DISTINCT username,
    CASE WHEN ends_with(username, '?') THEN 'Internal: ' || split_part(username, '?', 1)
        WHEN regexp_full_match(username, '[A-Za-z$]{5}[0-9]{2}') THEN 'User: ' || username
        ELSE 'Generic: ' || username
    END AS user_label
FROM campaign_scope
