WITH records AS (
    SELECT line_no, list_transform(string_split(line_text, chr(9)), lambda x: trim(x, :blanks)) AS f
    FROM contact_lines
    WHERE file_name = 'registry.tsv'
), entries AS (
    SELECT *, unnest(string_split(lower(f[2]), ';')) AS entry
    FROM records
    WHERE len(f) = 5 AND f[1] <> 'Product'
), patterns AS (
    SELECT line_no AS rule_order, f[1] AS product,
        trim(split_part(entry, '/', 1), :blanks) AS broker_family,
        trim(unnest(string_split(regexp_extract(entry, '(?s)/(.*)', 1), ',')), :blanks) AS pattern,
        CASE f[4] WHEN 'N' THEN 'inactive' WHEN 'E' THEN 'exempt' ELSE 'active' END AS status,
        [trim(x, :blanks) FOR x IN string_split(f[3], ';') IF trim(x, :blanks) <> ''] AS people,
        [trim(x, :blanks) FOR x IN string_split(lower(f[5]), ';') IF trim(x, :blanks) <> ''] AS versions
    FROM entries
)
SELECT DISTINCT rule_order, broker_family, replace(nullif(pattern, ''), '*', '') AS prefix,
    product, status,
    CASE WHEN len(people) > 0 THEN array_to_string(people, ';')
        WHEN status = 'inactive' THEN '' ELSE 'fallback' END AS approvers,
    coalesce(array_to_string(versions, ';'), '') AS releases,
    status <> 'inactive' AND len(people) = 0 AS uses_fallback
FROM patterns
WHERE broker_family <> ''
