WITH {ridge_respondents}
SELECT floor(least(wage, 27))::BIGINT AS wage_bin, floor(least(pow(10, score), 27))::BIGINT AS prediction_bin,
    count(*) AS n_rows, avg(wage - pow(10, score)) AS mean_residual
FROM subject JOIN linear_scores USING (id)
WHERE {has_wage}
GROUP BY ALL
