subject AS (SELECT DISTINCT row_id AS id, * FROM passengers),
model AS (SELECT 'survival_forest' AS model_name),
{inputs},
{tree_scores}
