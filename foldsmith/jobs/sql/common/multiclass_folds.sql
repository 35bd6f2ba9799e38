-- with: scorable
WITH folds AS (
    SELECT output_id, file_id, count(*) AS n_rows, avg((label = prediction)::INT) AS accuracy,
        stddev_pop(prediction) AS standard_deviation
    FROM scorable WHERE task = 'multiclass' GROUP BY ALL
), truth AS (
    SELECT output_id, file_id, label AS class, count(*) AS n, count_if(label = prediction) AS hits
    FROM scorable GROUP BY ALL
), guesses AS (
    SELECT output_id, file_id, prediction AS class, count(*) AS n FROM scorable GROUP BY ALL
), classes AS (
    SELECT output_id, file_id, coalesce(truth.n, 0) AS t, coalesce(guesses.n, 0) AS p,
        coalesce(hits, 0) AS h
    FROM truth FULL JOIN guesses USING (output_id, file_id, class)
)
SELECT output_id, file_id, n_rows, accuracy,
    avg(if(p = 0, 0, h / p)) AS precision, avg(if(t = 0, 0, h / t)) AS recall,
    avg(2 * h / (t + p)) AS f1_score,
    (sum(h) * n_rows - sum(t * p)) / nullif(n_rows * n_rows - sum(t * p), 0) AS cohen_kappa,
    if(count_if(t > 0) = 1, 0, avg(h / t + 1 - (p - h) / (n_rows - t)) FILTER (t > 0) / 2)
        AS roc_auc,
    standard_deviation
FROM folds JOIN classes USING (output_id, file_id)
GROUP BY output_id, file_id, n_rows, accuracy, standard_deviation
