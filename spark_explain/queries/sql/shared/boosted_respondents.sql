subject AS (SELECT row_id AS id, * FROM wage_survey),
model AS (SELECT 'wage_boost' AS model_name),
{inputs},
{tree_scores}
