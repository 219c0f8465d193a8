-- uses: execute_access
SELECT broker, user_id, count(*) AS project_count
FROM execute_access
GROUP BY ALL
