SELECT row_id, label, (list_position(classes, label) - 1)::INT AS class_index,
    [(c IS NOT DISTINCT FROM label)::INT FOR c IN classes] AS indicators
FROM (
    SELECT row_id, class AS label,
        (SELECT list_sort(list_distinct(list(class))) FROM specimens) AS classes
    FROM specimens
)
