WITH classes AS (
    SELECT output_id, label AS class,
        ifnull((label + lag(label) OVER ascending) / 2, '-inf'::DOUBLE) AS low,
        ifnull((label + lead(label) OVER ascending) / 2, 'inf'::DOUBLE) AS high
    FROM (SELECT DISTINCT output_id, label FROM fold_predictions WHERE isfinite(label))
    WINDOW ascending AS (PARTITION BY output_id ORDER BY label)
)
SELECT p.output_id, file_id, line_no, prediction, if(isfinite(prediction), class, NULL) AS snapped
FROM fold_predictions p JOIN manifests USING (output_id)
LEFT JOIN classes c ON c.output_id = p.output_id AND prediction >= low AND prediction < high
WHERE task IN ('binary', 'multiclass')
