-- with: scorable
WITH cells AS (
    SELECT output_id, label, prediction, count(*) AS n
    FROM scorable WHERE task IN ('binary', 'multiclass') GROUP BY ALL
), truth AS (
    SELECT output_id, label AS class, sum(n) AS t, sum(n) FILTER (label = prediction) AS h,
        first(prediction ORDER BY n DESC, prediction) FILTER (label != prediction) AS mistaken_for
    FROM cells GROUP BY 1, 2
), guesses AS (
    SELECT output_id, prediction AS class, sum(n) AS p FROM cells GROUP BY ALL
)
SELECT output_id, class, ifnull(t, 0)::BIGINT AS true_rows, ifnull(p, 0)::BIGINT AS predicted_rows,
    ifnull(h, 0)::BIGINT AS hits, ifnull(h / p, 0) AS precision, ifnull(h / t, 0) AS recall,
    ifnull(2 * h / (t + p), 0) AS f1_score, mistaken_for
FROM truth FULL JOIN guesses USING (output_id, class)
