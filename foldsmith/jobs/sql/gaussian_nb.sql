-- with: screening_cells
WITH training AS (
    SELECT * FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS side FROM screening_cells)
    WHERE side != fold
), floors AS (
    SELECT side, 1e-9 * max(v) AS least_variance
    FROM (SELECT side, var_pop(x) AS v FROM training GROUP BY side, name) GROUP BY 1
), model AS (
    SELECT side, label AS class, name, count(*) AS n, avg(x) AS mean,
        var_pop(x) + any_value(least_variance) AS v
    FROM training JOIN floors USING (side) GROUP BY ALL
), scores AS (
    SELECT row_id, fold, label, class,
        ln(max(n)) - sum(if(v > 0, ln(greatest(v, 1e-300)) + (x - mean) ^ 2 / v, 0)) / 2 AS score
    FROM screening_cells c JOIN model ON side = fold AND model.name = c.name GROUP BY ALL
)
SELECT row_id, fold, label, min(class) FILTER (behind < 1e-9) AS prediction,
    1 / sum(exp(-behind)) AS confidence
FROM (SELECT *, max(score) OVER (PARTITION BY row_id) - score AS behind FROM scores)
GROUP BY ALL
