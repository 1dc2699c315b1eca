WITH RECURSIVE {forest_passengers},
{path_dependent}
SELECT id AS row_id, base_value, sum(greatest(phi, 0)) AS phi_up, sum(least(phi, 0)) AS phi_down,
    base_value + sum(phi) AS rebuilt, score AS prediction, abs(rebuilt - score) <= 1e-9 AS adds_up
FROM explained
GROUP BY id, base_value, score
