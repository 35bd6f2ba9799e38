-- with: multiclass_folds
SELECT * FROM multiclass_folds
