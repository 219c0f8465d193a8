-- Each employee with themselves and with everyone above them, once each.
-- uses: reporting_lines
WITH RECURSIVE walk AS (
    SELECT account, account AS superior, 0 AS steps, [account] AS visited FROM reporting_lines
    UNION ALL
    SELECT w.account, manager, steps + 1, list_append(visited, manager)
    FROM walk w JOIN reporting_lines l ON l.account = superior
    WHERE manager IS NOT NULL AND NOT list_contains(visited, manager)
)
SELECT account, superior, steps FROM walk
