-- uses: group_members
SELECT broker, group_id, group_name, len(users) AS member_count,
    min(group_id) OVER twins AS keeper_id, count(*) OVER twins AS twin_count
FROM (SELECT broker, group_id, group_name, list(user_id ORDER BY user_id) AS users FROM group_members GROUP BY ALL)
WINDOW twins AS (PARTITION BY broker, users)
QUALIFY twin_count > 1
