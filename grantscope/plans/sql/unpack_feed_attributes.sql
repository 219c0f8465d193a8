WITH parsed AS (
    SELECT *, coalesce(regexp_matches(user_attributes, '^external=[^;]*;access='), false) AS well_formed,
        regexp_extract(
            user_attributes, '(?s)^external=([^;]*);access=(.*?)(;group=(.*))?$', ['e', 'a', 'tail', 'g']
        ) AS part
    FROM stored_feed
    WHERE application = 'SCM'
)
SELECT broker, project, state_name, username, loaded_at,
    if(starts_with(entitlement_attributes, 'product='), entitlement_attributes[9:], NULL) AS product,
    well_formed, if(well_formed, part.e, NULL) AS is_external,
    if(well_formed, coalesce(array_to_string(
        list_sort(list_distinct([x FOR x IN string_split(part.a, ';') IF x <> ''])), ';'
    ), ''), NULL) AS rights,
    if(well_formed AND part.tail <> '', part.g, NULL) AS group_names
FROM parsed
