-- with: best_folds
SELECT * EXCLUDE (feature_importance_path) FROM best_folds
