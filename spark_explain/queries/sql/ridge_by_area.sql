WITH sums AS (
    SELECT area_id, count(*) AS n_rows, avg(education) AS a, avg(experience) AS b, avg(log10(wage)) AS y,
        var_pop(education) * n_rows + 1 AS aa, var_pop(experience) * n_rows + 1 AS bb, covar_pop(education, experience) * n_rows AS ab,
        covar_pop(education, log10(wage)) * n_rows AS a_y, covar_pop(experience, log10(wage)) * n_rows AS b_y,
        stddev_samp(education) AS spread_a, stddev_samp(experience) AS spread_b
    FROM wage_survey
    WHERE isfinite(education) AND isfinite(experience) AND {has_wage}
    GROUP BY area_id
)
SELECT area_id, n_rows, y - wa * a - wb * b AS intercept, wa AS education_coef, wb AS experience_coef,
    wa * spread_a AS education_importance, wb * spread_b AS experience_importance
FROM (SELECT *, (bb * a_y - ab * b_y) / (aa * bb - ab * ab) AS wa, (aa * b_y - ab * a_y) / (aa * bb - ab * ab) AS wb FROM sums)
