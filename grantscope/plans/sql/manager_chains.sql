-- uses: reporting_lines, superiors
SELECT account, manager, superior AS top_account, steps AS depth, steps IS NULL AS hits_loop
FROM reporting_lines
LEFT JOIN (
    SELECT * FROM superiors WHERE superior IN (SELECT account FROM reporting_lines WHERE manager IS NULL)
) USING (account)
