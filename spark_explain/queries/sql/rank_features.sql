WITH {ridge_respondents},
effects AS (
    SELECT feature, effect, avg(effect) OVER (PARTITION BY feature) AS mean, log10(wage) AS y, log10(wage) - score AS residual
    FROM (SELECT id, feature, sum(weight * value) AS effect FROM terms GROUP BY ALL)
    JOIN subject USING (id) JOIN linear_scores USING (id)
    WHERE {has_wage}
),
importances AS (
    SELECT feature, stddev_samp(effect) AS coefficient, avg(abs(effect - mean)) AS shapley,
        (avg((residual + effect - mean) ^ 2) + var_pop(effect) - avg(residual ^ 2)) / var_pop(y) AS permutation
    FROM effects GROUP BY feature
)
SELECT method, feature, importance, row_number() OVER (PARTITION BY method ORDER BY importance, feature) AS feature_rank
FROM importances UNPIVOT (importance FOR method IN (coefficient, shapley, permutation))
