-- uses: unpack_feed_attributes
WITH seen AS (
    SELECT broker, lower(project) AS project, rtrim(lower(username), '?') AS username, loaded_at,
        list_sort(list_distinct(flatten(list(string_split(nullif(rights, ''), ';'))))) AS held
    FROM unpack_feed_attributes
    WHERE well_formed AND state_name = '***All***'
        AND broker IS NOT NULL AND project IS NOT NULL AND username IS NOT NULL
    GROUP BY 1, 2, 3, 4
), changes AS (
    SELECT * FROM seen
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY broker, project, username ORDER BY loaded_at)
)
SELECT broker, project, username, loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY broker, project, username ORDER BY loaded_at) AS valid_to,
    coalesce(array_to_string(held, ';'), '') AS rights
FROM changes
