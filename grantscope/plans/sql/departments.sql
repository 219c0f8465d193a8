SELECT lower(account) AS username, min(department) AS department
FROM employees
WHERE account IS NOT NULL AND department IS NOT NULL
GROUP BY 1
