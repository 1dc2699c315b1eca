subject AS (SELECT row_id AS id, * FROM census_income),
model AS (SELECT 'income_logit' AS model_name),
{inputs},
{linear_scores}
