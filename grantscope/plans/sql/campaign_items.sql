-- The full campaign extract of a table named campaign_feed.
WITH items AS (
    SELECT DISTINCT * EXCLUDE (user_attributes),
        substr(rtrim(entitlement_attributes, ' '), 9) AS product,
        CASE WHEN contains(contact_email, '@') THEN split_part(contact_email, '@', 1) END AS manager_id,
        if(ends_with(username, '?'), split_part(username, '?', 1), username) AS person_id
    FROM campaign_feed
    WHERE application = 'SCM' AND starts_with(lower(app_instance), 'prod-')
)
SELECT
    concat('Product: ' || if(product = '', 'Unknown', product), '/Broker: ' || broker,
        '/Project: ' || project) AS res_name1,
    '-' AS res_name2,
    if(trim(contact_email, ' ') = '', 'Unknown', manager_id) AS res_name3,
    person_id,
    CASE WHEN ends_with(username, '?') THEN 'Internal: ' || person_id
        WHEN first_name IS NOT NULL AND last_name IS NOT NULL THEN first_name || ' ' || last_name
        WHEN regexp_full_match(username, '[A-Za-z$]{5}[0-9]{2}') THEN username
        ELSE 'Generic: ' || username
    END || '- (' || person_id || ')' AS user_name,
    coalesce(company, 'Unassigned') AS organization,
    coalesce(department, 'Unassigned') AS organization_type,
    email, manager_id, 'N/A' AS manager_name, title, first_name, last_name,
    'Active (' || status || ')' AS status
FROM items LEFT JOIN employees ON lower(account) = lower(username)
