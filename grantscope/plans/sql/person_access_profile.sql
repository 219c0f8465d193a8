-- uses: held_rights, departments
SELECT username, department, count(DISTINCT broker) AS broker_count, count(*) AS entitlements,
    count(*) FILTER (is_privileged) AS privileged,
    array_to_string(list_sort(list_distinct(flatten(list(held)))), ';') AS rights
FROM held_rights LEFT JOIN departments USING (username)
GROUP BY username, department
