-- uses: campaign_scope
SELECT DISTINCT contact_email, CASE WHEN trim(contact_email, ' ') = '' THEN 'Unknown'
    WHEN contains(contact_email, '@') THEN split_part(contact_email, '@', 1) END AS reviewer
FROM campaign_scope
