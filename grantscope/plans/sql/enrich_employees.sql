-- uses: campaign_scope
SELECT * FROM (SELECT DISTINCT username FROM campaign_scope)
LEFT JOIN employees ON lower(account) = lower(username)
