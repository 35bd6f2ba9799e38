-- with: learner_means
SELECT run_file, count(*) AS configs,
    stddev_pop(COLUMNS('^(accuracy|precision|recall|f1_score|mcc|cohen_kappa|roc_auc)$'))
        AS '\1_std'
FROM learner_means
GROUP BY 1
