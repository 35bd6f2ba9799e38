-- with: ranked_importances
SELECT * FROM ranked_importances
