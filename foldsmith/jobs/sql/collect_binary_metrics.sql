-- with: binary_folds
SELECT output_id, file_id, n_rows, accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score,
    if(tp * tn = fp * fn, 0,
        (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn)) / sqrt((tn + fp) * (tn + fn))) AS mcc,
    roc_auc, standard_deviation
FROM binary_folds
