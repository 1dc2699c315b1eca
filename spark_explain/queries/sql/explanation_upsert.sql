WITH RECURSIVE subject AS (
    SELECT row_id AS id, *
    FROM (FROM wage_survey UNION ALL BY NAME FROM wage_feed)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY surveyed_at DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1
),
model AS (SELECT 'wage_boost' AS model_name),
{inputs},
{tree_scores},
{path_dependent}
SELECT row_id, feature, delivery_id, phi, score AS prediction FROM subject JOIN explained USING (id)
