-- uses: review_feed
SELECT * EXCLUDE (loaded_at)
FROM stored_feed
WHERE (application = 'SCM' AND broker = 'depot10' AND left(project, 1) IN ('A', 'a')) IS NOT TRUE
UNION ALL
SELECT * FROM review_feed WHERE broker = 'depot10' AND left(project, 1) IN ('A', 'a')
