SELECT column_name, coalesce(cell, '0') AS value,
    row_number() OVER (PARTITION BY column_name ORDER BY coalesce(cell, '0')) - 1 AS code,
    count(*) AS n_rows, count(*) - count(cell) AS n_filled
FROM screenings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (site, diet, smoker, referral))
GROUP BY 1, 2
