-- with: candidates, split_pairs
WITH merged AS (
    SELECT run_file, list_sort(list_distinct(string_split(params, ';'))) AS items,
        max(sd_id) AS known_id
    FROM (
        SELECT * FROM split_configs
        UNION ALL BY NAME SELECT * FROM candidates WHERE stage = 'datasplit'
    )
    GROUP BY 1, 2
)
SELECT run_file, array_to_string(items, ';') AS params, known_id,
    coalesce(known_id, (SELECT greatest(max(sd_id), 0) FROM split_configs)
        + row_number() OVER (PARTITION BY known_id ORDER BY run_file, params)) AS sd_id,
    pairs
FROM merged JOIN split_pairs USING (items)
