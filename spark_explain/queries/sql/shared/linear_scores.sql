terms AS (
    SELECT model_name, id, outcome, term, feature, weight,
        CASE WHEN level_name = '' THEN x WHEN text = level_name THEN 1 ELSE 0 END AS value
    FROM inputs JOIN linear_terms USING (model_name, feature)
),
linear_scores AS (
    SELECT model_name, id, outcome, effects + weight AS score
    FROM (SELECT model_name, id, outcome, sum(weight * value) AS effects FROM terms GROUP BY ALL)
    JOIN (SELECT * FROM linear_terms WHERE term = 'intercept') USING (model_name, outcome)
)
