SELECT account, manager_dn,
    CASE WHEN contains(manager_dn, ',')
        THEN trim(replace(split_part(lower(manager_dn), ',', 1), 'cn=', ''), ' ')
        WHEN manager_dn IS NOT NULL THEN '' END AS manager_name
FROM employees
