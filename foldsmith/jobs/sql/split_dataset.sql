SELECT 5 * (rep - 1) + fold AS file_id, if(position % 5 + 1 = fold, 'test', 'train') AS role, class,
    rep, fold, count(*) AS n_rows, min(row_id) AS min_row_id, max(row_id) AS max_row_id
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS fold,
        row_number() OVER (PARTITION BY rep, class ORDER BY md5('42:' || rep || ':' || row_id)) - 1
            AS position
    FROM (SELECT row_id, class, unnest([1, 2]) AS rep FROM screenings WHERE class IS NOT NULL)
)
GROUP BY ALL
