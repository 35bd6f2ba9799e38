-- with: scorable
SELECT output_id, file_id, count(*) AS n_rows, avg((label = prediction)::INT) AS accuracy,
    stddev_pop(prediction) AS standard_deviation, max(written_at) AS last_written_at,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label != 1 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction != 1) AS fn,
    count(*) FILTER (label != 1 AND prediction != 1) AS tn,
    if(tp + fn = 0 OR tn + fp = 0, 0, (tp / (tp + fn) + tn / (tn + fp)) / 2) AS roc_auc
FROM scorable
WHERE task = 'binary'
GROUP BY 1, 2
