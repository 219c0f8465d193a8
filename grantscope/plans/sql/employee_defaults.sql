SELECT account, coalesce(company, 'Unassigned') AS organization,
    coalesce(department, 'Unassigned') AS organization_type, 'N/A' AS manager_name,
    'Active (' || status || ')' AS status
FROM employees
