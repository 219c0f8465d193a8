-- uses: group_members
WITH sized AS (
    SELECT broker, group_id, user_id, count(*) OVER (PARTITION BY broker, group_id) AS members
    FROM group_members
    QUALIFY members >= 3
)
SELECT broker, a.group_id, b.group_id AS other_group_id, count(*) AS shared_members,
    count(*) / (a.members + b.members - count(*)) AS similarity
FROM sized a JOIN sized b USING (broker, user_id)
WHERE a.group_id < b.group_id
GROUP BY broker, a.group_id, b.group_id, a.members, b.members
HAVING 5 * count(*) >= 4 * (a.members + b.members - count(*))
