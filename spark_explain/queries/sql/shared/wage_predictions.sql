subject AS (SELECT row_id AS id, * FROM wage_survey),
model AS (SELECT unnest(['wage_ridge', 'wage_boost']) AS model_name),
{inputs},
{linear_scores},
{tree_scores},
predictions AS (
    SELECT model_name, id, pow(10, score) AS prediction FROM linear_scores UNION ALL SELECT model_name, id, score FROM tree_scores
)
