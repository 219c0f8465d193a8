-- uses: project_states, process_rules, reconcile_accounts
WITH approvers AS (
    SELECT broker, process_id, bool_and(action IS NOT NULL) AS all_leave
    FROM process_rules LEFT JOIN reconcile_accounts USING (broker, user_id)
    WHERE rule_id = 14
    GROUP BY ALL
), lists AS (
    SELECT DISTINCT broker, process_id, entry_kind FROM access_entries WHERE entry_kind = 'approver'
)
SELECT broker, process_id, project_id, state_id,
    CASE WHEN entry_kind IS NULL THEN 'no_list' WHEN all_leave IS NULL THEN 'no_approver'
        WHEN all_leave THEN 'only_orphans' END AS reason
FROM state_processes
JOIN project_states USING (broker, state_id)
LEFT JOIN lists USING (broker, process_id)
LEFT JOIN approvers USING (broker, process_id)
WHERE process_type = 'ApproveProcess' AND reason IS NOT NULL
