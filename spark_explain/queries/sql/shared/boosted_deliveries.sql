subject AS (SELECT DISTINCT delivery_id AS id, * FROM wage_feed),
model AS (SELECT 'wage_boost' AS model_name),
{inputs},
{tree_scores}
