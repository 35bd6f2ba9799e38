WITH axis AS (
    SELECT entry_id, generate_subscripts(axes, 1) AS place, unnest(axes) AS a FROM run_settings
), bounds AS (
    SELECT *, a.flag IS NOT NULL AND list_count(a.choices) = len(a.choices) AS whole,
        [try_cast(c AS DECIMAL(18, 9)) * 1000000000::HUGEINT
            FOR c IN list_append(a.choices, '1')]::BIGINT[] AS billionths
    FROM axis
), items AS (
    SELECT entry_id, place, [a.flag || '=' || value FOR value IN CASE
        WHEN whole AND a.kind = 'single' THEN a.choices[1:1]
        WHEN whole AND a.kind = 'list' THEN a.choices
        WHEN whole AND a.kind = 'range' AND len(a.choices) IN (2, 3) AND billionths[3] != 0
            AND list_bool_and([regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)') FOR c IN a.choices])
        THEN [rtrim(rtrim((v * 0.000000001)::VARCHAR, '0'), '.')
            FOR v IN range(billionths[1], billionths[2], billionths[3])]
        ELSE [] END] AS items
    FROM bounds
), combinations AS (
    WITH RECURSIVE partial(entry_id, place, number, chosen) AS (
        SELECT entry_id, 0::BIGINT, 0::BIGINT, []::VARCHAR[] FROM run_settings
        UNION ALL
        SELECT entry_id, i.place, number * len(i.items) + unnest(range(len(i.items))),
            list_append(chosen, unnest(i.items))
        FROM partial p JOIN items i USING (entry_id) WHERE i.place = p.place + 1
    )
    SELECT * FROM partial
)
SELECT entry_id, number + 1 AS candidate, run_file, stage, executable,
    if(place = 0, 'default', array_to_string(chosen, ';')) AS params
FROM run_settings JOIN combinations USING (entry_id)
WHERE place = coalesce(len(axes), 0)
