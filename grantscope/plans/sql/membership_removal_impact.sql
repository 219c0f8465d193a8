-- uses: group_members, membership_rights
SELECT broker, user_id, group_id, count(givers) AS rights_given,
    count(*) FILTER (givers = 1) AS rights_sole,
    CASE WHEN rights_given = 0 THEN 'idle' WHEN rights_sole = 0 THEN 'redundant' ELSE 'needed' END AS verdict
FROM group_members
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY broker, user_id, project_id, access_right) AS givers
    FROM membership_rights
) USING (broker, user_id, group_id)
GROUP BY broker, user_id, group_id
