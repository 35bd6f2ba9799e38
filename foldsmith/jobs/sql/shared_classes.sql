-- with: specimen_folds
SELECT *,
    if(shared, row_number() OVER (PARTITION BY fold, shared ORDER BY label) - 1, NULL)::INT
        AS shared_index
FROM (
    SELECT fold::INT AS fold, label, count(*) FILTER (own != fold) AS train_rows,
        count(*) FILTER (own = fold) AS test_rows, train_rows > 0 AND test_rows > 0 AS shared
    FROM (SELECT label, fold AS own, unnest(range(1, 6)) AS fold FROM specimen_folds)
    GROUP BY 1, 2
)
