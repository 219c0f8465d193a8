-- uses: manager_account as manager_names
SELECT DISTINCT lower(account) AS account, manager_name,
    CASE WHEN manager_name <> '' AND manager_name IN (SELECT lower(account) FROM employees)
        THEN manager_name END AS manager_account
FROM manager_names
WHERE account IS NOT NULL
