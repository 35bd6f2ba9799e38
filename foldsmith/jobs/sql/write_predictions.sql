SELECT output_id, file_id, line_no,
    if(task IN ('binary', 'multiclass', 'regression'), task, 'unknown') AS task, label, prediction
FROM fold_predictions LEFT JOIN manifests USING (output_id)
