-- with: csv_columns
SELECT * FROM csv_columns
