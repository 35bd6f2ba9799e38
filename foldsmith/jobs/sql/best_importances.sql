-- with: best_folds, ranked_importances
SELECT run_file, name, result_id, importance, rank
FROM best_folds JOIN ranked_importances USING (feature_importance_path)
