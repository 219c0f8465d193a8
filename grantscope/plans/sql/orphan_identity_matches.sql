-- uses: reconcile_accounts
WITH orphans AS (
    SELECT broker, user_id, username, trim(lower(realname), :blanks) AS written,
        CASE WHEN contains(written, ',')
            THEN trim(written[strpos(written, ',') + 1:], :blanks) || ' '
                || trim(split_part(written, ',', 1), :blanks)
            ELSE written END AS a
    FROM reconcile_accounts
), staff AS (
    SELECT DISTINCT lower(account) AS login, lower(first_name || ' ' || last_name) AS b
    FROM employees
    WHERE lower(account) IN (SELECT lower(account) FROM directory_accounts)
), pairs AS (
    -- One edit cannot touch both the first two and the last two of five or more characters.
    SELECT * FROM orphans JOIN staff ON left(a, 2) = left(b, 2)
    UNION SELECT * FROM orphans JOIN staff ON right(a, 2) = right(b, 2)
    UNION SELECT * FROM orphans JOIN staff ON length(a) < 5 AND length(b) <= length(a) + 1
), near AS (
    -- DuckDB's own edit distance counts bytes, so each possible edit is tried here instead.
    SELECT *, (a <> b)::INTEGER AS distance
    FROM pairs
    WHERE abs(length(a) - length(b)) <= 1 AND list_bool_or(list_transform(
        range(1, length(a) + 2),
        lambda i: left(a, i - 1) = left(b, i - 1) AND (
            substr(a, i + 1) IN (substr(b, i), substr(b, i + 1)) OR substr(a, i) = substr(b, i + 1))
    ))
    QUALIFY distance = min(distance) OVER (PARTITION BY broker, user_id)
)
SELECT broker, user_id, username, min(login) AS employee_account, distance,
    count(DISTINCT login) AS candidate_count
FROM near
GROUP BY ALL
