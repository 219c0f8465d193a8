WITH records AS (
    SELECT line_no, list_transform(string_split(line_text, ','), lambda x: trim(x, :blanks)) AS f
    FROM contact_lines
    WHERE file_name = 'mapping.csv'
)
SELECT line_no AS rule_order, split_part(lower(f[1]), '_', 1) AS broker_family,
    replace(lower(nullif(f[2], '')), '*', '') AS prefix,
    CASE WHEN lower(f[4]) = 'eol' THEN 'inactive' ELSE 'active' END AS status,
    CASE WHEN status = 'active' AND f[3] = '' THEN 'fallback' ELSE f[3] END AS approvers,
    status = 'active' AND f[3] = '' AS uses_fallback
FROM records
WHERE len(f) = 4 AND f[1] NOT IN ('', 'BROKER')
