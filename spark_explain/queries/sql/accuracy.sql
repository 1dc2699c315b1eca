WITH RECURSIVE {forest_passengers}
SELECT CASE WHEN grouping(pclass) = 1 THEN 'all' ELSE 'pclass' END AS scope, pclass, count(*) AS n_rows,
    count(*) FILTER (survived = (score > 0.5)::INT) AS n_correct, n_correct / n_rows AS accuracy
FROM subject JOIN tree_scores USING (id)
WHERE survived IN (0, 1)
GROUP BY ROLLUP (pclass)
