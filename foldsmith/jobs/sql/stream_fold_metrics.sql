-- with: binary_folds
SELECT output_id, file_id, tp, fp, fn, tn, roc_auc, last_written_at FROM binary_folds
