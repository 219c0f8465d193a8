-- uses: project_approvers, present_people, superiors
SELECT broker, project_id, approvers[1] AS reviewer,
    coalesce(arg_min(superior, steps), 'fallback') AS substitute, min(steps) AS hops
FROM project_approvers
LEFT JOIN (SELECT * FROM superiors WHERE superior IN (SELECT account FROM present_people))
    ON account = approvers[1]
WHERE approvers[1] NOT IN (SELECT account FROM present_people)
GROUP BY 1, 2, 3
