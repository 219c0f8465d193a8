-- uses: reconcile_accounts, held_rights
SELECT broker, username, count(held) AS entitlements,
    count(*) FILTER (is_privileged) AS privileged,
    count(*) FILTER (list_contains(held, 'UPDATE')) AS writable,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(held)))), ';'), '') AS rights
FROM (SELECT DISTINCT broker, lower(trim(username, :blanks)) AS username FROM reconcile_accounts)
LEFT JOIN held_rights USING (broker, username)
GROUP BY broker, username
