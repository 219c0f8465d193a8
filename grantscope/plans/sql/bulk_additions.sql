SELECT broker, group_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT user_id) AS users_added
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, added_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM memberships
    WHERE added_at IS NOT NULL
)
GROUP BY broker, group_id, window_start
HAVING users_added >= 5
