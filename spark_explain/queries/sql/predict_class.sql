FROM (
    WITH {logit_census}
    SELECT model_name, id AS row_id, CASE WHEN score > 0 THEN 'upper' ELSE 'lower' END AS predicted, 1 / (1 + exp(-abs(score))) AS probability
    FROM linear_scores
)
UNION ALL
FROM (
    WITH subject AS (SELECT row_id AS id, * FROM flowers), model AS (SELECT 'species_softmax' AS model_name), {inputs}, {linear_scores}
    SELECT model_name, id, first(outcome ORDER BY score DESC, outcome), 1 / sum(exp(score - top))
    FROM (SELECT *, max(score) OVER (PARTITION BY id) AS top FROM linear_scores)
    GROUP BY ALL
)
UNION ALL
FROM (
    WITH RECURSIVE {forest_passengers}
    SELECT model_name, id, CASE WHEN score > 0.5 THEN '1' ELSE '0' END, greatest(score, 1 - score) FROM tree_scores
)
