SELECT p.*, task
FROM fold_predictions p JOIN manifests USING (output_id)
WHERE isfinite(label) AND isfinite(prediction)
