WITH {logit_census}
SELECT id AS row_id, feature, value AS feature_value, weight * (value - avg(value) OVER (PARTITION BY feature)) AS phi,
    (SELECT avg(score) FROM linear_scores) AS base_value
FROM terms
