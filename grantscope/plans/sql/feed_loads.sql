WITH gaps AS (
    SELECT *, epoch_us(loaded_at) - lag(epoch_us(loaded_at)) OVER arrival > 30 * 60 * 1000000 AS starts_load
    FROM stored_feed
    WINDOW arrival AS (PARTITION BY application, broker ORDER BY loaded_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts_load) OVER (PARTITION BY application, broker ORDER BY loaded_at) AS load_no
    FROM gaps
)
SELECT application, broker, min(loaded_at) AS first_at, max(loaded_at) AS last_at,
    count(*) AS row_count, count(*) FILTER (ends_with(username, '?')) AS unmapped_rows
FROM numbered
GROUP BY application, broker, load_no
