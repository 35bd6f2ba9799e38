WITH delivered AS (
    SELECT *, [sd_id, pp_id, feature_extraction_id, feature_selection_id, algo_id, file_id] AS key,
        DATE '1970-01-01' + floor(epoch(computed_at) / 86400)::INT AS day
    FROM fold_results
), held AS (
    SELECT key, day,
        max(max(result_id)) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS previous_id,
        max(max(result_id)) OVER so_far AS stored_id
    FROM delivered WHERE sd_id != -1 AND algo_id != -1
    GROUP BY key, day WINDOW so_far AS (PARTITION BY key ORDER BY day NULLS LAST)
)
SELECT d.result_id, d.day,
    CASE WHEN stored_id IS NULL THEN 'set_aside' WHEN stored_id != d.result_id THEN 'stale'
        WHEN previous_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
    previous_id, stored_id, s.roc_auc, s.mse, s.model_path
FROM delivered d
LEFT JOIN held h ON d.key = h.key AND d.day IS NOT DISTINCT FROM h.day
LEFT JOIN fold_results s ON s.result_id = stored_id
