-- with: screening_cells
SELECT label, name, count(*) AS n_rows, count(*) / (SELECT count(*) FROM screenings) AS prior,
    avg(x) AS mean,
    var_pop(x) + 1e-9 * (
        SELECT max(v) FROM (SELECT var_pop(x) AS v FROM screening_cells GROUP BY name)
    ) AS variance
FROM screening_cells
GROUP BY 1, 2
