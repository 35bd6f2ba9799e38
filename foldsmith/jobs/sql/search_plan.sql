-- with: candidates, split_pairs
WITH alternatives AS (
    SELECT DISTINCT run_file, stage, executable,
        list_sort(list_distinct(string_split(params, ';'))) AS items
    FROM candidates WHERE executable IS NOT NULL
), counted AS (
    SELECT run_file, count(*) FILTER (stage = 'pre_processing') AS preparations,
        count(*) FILTER (stage = 'datasplit') AS splits,
        count(*) FILTER (stage = 'feature_extraction') AS extractions,
        count(*) FILTER (stage = 'feature_selection') AS selections,
        count(*) FILTER (stage = 'algorithm') AS learners,
        coalesce(sum(pairs) FILTER (stage = 'datasplit'), 0)::BIGINT AS all_pairs,
        greatest(preparations, 1) * greatest(extractions, 1) * greatest(selections, 1) * learners
            AS per_split
    FROM (SELECT DISTINCT run_file FROM run_settings)
    LEFT JOIN alternatives USING (run_file) LEFT JOIN split_pairs USING (items)
    GROUP BY 1
)
SELECT * EXCLUDE (all_pairs, per_split), per_split * splits AS chains, per_split * all_pairs AS fits
FROM counted
