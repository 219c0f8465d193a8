WITH scoped AS (
    SELECT *, substr(rtrim(entitlement_attributes, ' '), 9) AS product
    FROM stored_feed
    WHERE application = 'SCM' AND starts_with(lower(app_instance), 'prod-')
)
SELECT DISTINCT
    format('Product:{}/Broker:{}/Project:{}', if(product = '', 'Unknown', product), broker, project)
        AS entitlement,
    CASE WHEN trim(contact_email, ' ') = '' THEN 'Unknown'
        WHEN contains(contact_email, '@') THEN split_part(contact_email, '@', 1) || '@example.org'
    END AS contact,
    CASE WHEN ends_with(username, '?') THEN 'Internal: ' || split_part(username, '?', 1)
        WHEN regexp_full_match(username, '[A-Za-z$]{5}[0-9]{2}') THEN 'User: ' || username
        ELSE 'Generic: ' || username
    END AS user_label
FROM scoped
