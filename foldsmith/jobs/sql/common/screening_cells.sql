WITH dealt AS (
    SELECT * EXCLUDE (site, diet, smoker, referral, class),
        (class IS NOT DISTINCT FROM 1)::INT AS label,
        ((row_number() OVER (
            PARTITION BY class IS NOT DISTINCT FROM 1 ORDER BY md5('42:1:' || row_id)
        ) - 1) % 5 + 1)::INT AS fold
    FROM screenings
)
SELECT row_id, fold, label, name, if(isfinite(cell), cell, 0) AS x
FROM dealt UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id, label, fold))))
