-- uses: review_feed
SELECT * EXCLUDE (loaded_at)
FROM stored_feed
WHERE (application = 'SCM' AND project IS NOT NULL
    AND broker IN (SELECT broker FROM brokers UNION SELECT broker FROM review_feed)) IS NOT TRUE
UNION ALL
SELECT * FROM review_feed
