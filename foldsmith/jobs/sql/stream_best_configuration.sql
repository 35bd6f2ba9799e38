-- with: learner_means
SELECT run_file, algo_id, results, roc_auc, last_computed_at
FROM learner_means
QUALIFY rank() OVER (PARTITION BY run_file ORDER BY round(roc_auc, 9) DESC) = 1
