-- with: scorable
SELECT output_id, file_id, count(*) AS n_rows,
    if(min(label) = max(label), (min(prediction) = max(prediction))::INT,
        1 - var_pop(label - prediction) / var_pop(label)) AS evs,
    avg(abs(label - prediction)) AS mae, avg((label - prediction) ^ 2) AS mse,
    median(abs(label - prediction)) AS medae
FROM scorable
WHERE task = 'regression'
GROUP BY ALL
