SELECT row_id, class AS label,
    (row_number() OVER (PARTITION BY class ORDER BY md5('42:1:' || row_id)) - 1) % 5 + 1 AS fold
FROM specimens
WHERE class IS NOT NULL
