-- uses: merge_tokens
SELECT *, array_to_string(list_filter(
    string_split(group_names, ';'),
    lambda token: NOT list_contains(string_split(legacy_groups, ';'), token)
), ';') AS lost_groups
FROM merge_tokens
WHERE lost_groups <> ''
