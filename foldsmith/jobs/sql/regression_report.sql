-- with: run_results
SELECT *,
    rank() OVER (PARTITION BY run_file, algorithm ORDER BY round(mse, 9)) = 1 AS best_of_algorithm,
    rank() OVER (PARTITION BY run_file ORDER BY round(mse, 9)) = 1 AS best_of_run
FROM (
    SELECT run_file, algo_id, executable AS algorithm, params, count(*) AS results,
        avg(evs) FILTER (isfinite(evs)) AS evs, avg(mae) FILTER (isfinite(mae)) AS mae,
        avg(mse) AS mse, avg(medae) FILTER (isfinite(medae)) AS medae
    FROM run_results LEFT JOIN stage_configs ON config_id = algo_id
    WHERE isfinite(mse)
    GROUP BY 1, 2, 3, 4
)
