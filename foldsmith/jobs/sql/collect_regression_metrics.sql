-- with: regression_folds
SELECT * FROM regression_folds
