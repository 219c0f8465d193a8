-- uses: project_approvers, present_people
WITH listed AS (
    SELECT DISTINCT broker, project_id, approvers[1] AS leader, unnest(approvers) AS approver
    FROM project_approvers
), judged AS (
    SELECT *, account IS NULL AS departed,
        bool_and(account IS NULL) OVER (PARTITION BY broker, project_id) AS stranded
    FROM listed LEFT JOIN present_people ON account = approver
)
SELECT approver, count(*) AS project_count,
    count(*) FILTER (approver = leader) AS first_reviewer_count,
    count(*) FILTER (stranded) AS stranded_count
FROM judged
WHERE departed
GROUP BY approver
