-- with: specimen_folds
SELECT fold::INT AS fold, row_id, label, count(*) OVER (PARTITION BY fold) / (
    count(DISTINCT label) OVER (PARTITION BY fold) * count(*) OVER (PARTITION BY fold, label)
) AS weight
FROM (SELECT row_id, label, fold AS own, unnest(range(1, 6)) AS fold FROM specimen_folds)
WHERE own != fold
