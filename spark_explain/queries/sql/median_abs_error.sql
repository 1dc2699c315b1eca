WITH {ridge_respondents}
SELECT {area_scope}, quantile_cont(abs(wage - pow(10, score)), 0.5) AS median_error
FROM subject JOIN linear_scores USING (id)
WHERE {has_wage}
GROUP BY ROLLUP (area_id)
