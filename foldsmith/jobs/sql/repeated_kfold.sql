SELECT k, rep, row_id, class, (position % k + 1)::INT AS fold, k * (rep - 1) + fold AS file_id
FROM (
    SELECT *, unnest([3, 5]) AS k,
        row_number() OVER (PARTITION BY rep, class ORDER BY md5('42:' || rep || ':' || row_id)) - 1
            AS position
    FROM (SELECT row_id, class, unnest([1, 2, 3]) AS rep FROM specimens WHERE class IS NOT NULL)
)
