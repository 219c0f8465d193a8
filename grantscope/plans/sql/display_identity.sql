-- uses: enrich_employees
SELECT username, if(ends_with(username, '?'), split_part(username, '?', 1), username) AS person_id,
    CASE WHEN ends_with(username, '?') THEN 'Internal: ' || person_id
        WHEN first_name IS NOT NULL AND last_name IS NOT NULL THEN first_name || ' ' || last_name
        WHEN regexp_full_match(username, '[A-Za-z$]{5}[0-9]{2}') THEN username
        ELSE 'Generic: ' || username
    END || '- (' || person_id || ')' AS user_name
FROM enrich_employees
