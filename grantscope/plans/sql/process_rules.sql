-- Rules 9 to 15, for each process that an account may run through a group.
-- uses: group_members, execute_gate
SELECT e.broker, p.process_id, p.state_id, m.group_id, m.user_id, unnest([
    CASE WHEN process_type IN ('CompareViewProcess', 'ListVersionProcess') THEN 9 END,
    CASE WHEN process_type = 'CheckOutProcess'
        AND update_mode = 'N' AND concurrent_mode = 'N' AND reserve_mode = 'N' THEN 10 END,
    -- The process types that change versions, packages, items or paths.
    CASE WHEN process_type IN (
        'CheckInProcess', 'DeleteVersionsProcess', 'CreatePackageProcess',
        'ConcurrentMergeProcess', 'CrossEnvMergeProcess', 'DeletePackageProcess', 'DemoteProcess',
        'InteractiveMergeProcess', 'MoveItemProcess', 'MovePackageProcess', 'MovePathProcess',
        'RemoveItemProcess', 'RemovePathProcess', 'RenameItemProcess', 'RenamePathProcess',
        'SwitchPackageProcess', 'TakeSnapshotProcess'
    ) THEN 11 END,
    CASE WHEN process_type = 'CheckOutProcess'
        AND (update_mode = 'Y' OR concurrent_mode = 'Y' OR reserve_mode = 'N') THEN 12 END,
    CASE WHEN process_type = 'PromoteProcess' THEN 13 END,
    CASE WHEN process_type = 'ApproveProcess' AND EXISTS (
        SELECT 1 FROM access_entries l
        WHERE l.entry_kind = 'approver' AND l.broker = e.broker AND l.process_id = e.process_id
            AND (l.group_id = m.group_id OR l.user_id = m.user_id)
    ) THEN 14 END,
    CASE WHEN process_type IN ('UDPProcess', 'NotifyProcess') THEN 15 END
]) AS rule_id
FROM access_entries e
JOIN state_processes p ON p.broker = e.broker AND p.process_id = e.process_id
JOIN group_members m ON m.broker = e.broker AND m.group_id = e.group_id
JOIN execute_gate g ON g.broker = m.broker AND g.user_id = m.user_id
WHERE e.entry_kind = 'process' AND e.can_execute = 'Y'
