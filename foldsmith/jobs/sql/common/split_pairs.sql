-- with: candidates
WITH settings AS (
    SELECT DISTINCT list_sort(list_distinct(string_split(params, ';'))) AS items
    FROM (SELECT params FROM candidates UNION SELECT params FROM split_configs)
), flags AS (
    SELECT items, fallback, [item[3:] FOR item IN items IF starts_with(item, flag)] AS given
    FROM (SELECT items, unnest(['k=', 'r=']) AS flag, unnest([5, 1]) AS fallback FROM settings)
)
SELECT items, nullif(product(CASE
    WHEN len(given) = 0 THEN fallback
    WHEN len(given) = 1 AND regexp_full_match(given[1], '\d{1,6}') THEN given[1]::INT
    ELSE 0 END), 0)::BIGINT AS pairs
FROM flags
GROUP BY 1
