SELECT *
FROM (SELECT row_id, class AS label, list_value(*COLUMNS('m\d\d')) AS features FROM specimens)
WHERE label IS NOT NULL AND len([x FOR x IN features IF isfinite(x)]) = 24
