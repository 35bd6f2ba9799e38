SELECT r.*, run_file, s.params AS split_params
FROM fold_results r JOIN split_configs s USING (sd_id)
