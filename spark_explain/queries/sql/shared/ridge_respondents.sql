subject AS (SELECT row_id AS id, * FROM wage_survey),
model AS (SELECT 'wage_ridge' AS model_name),
{inputs},
{linear_scores}
