WITH RECURSIVE {boosted_respondents},
{path_dependent},
tops AS (FROM explained QUALIFY row_number() OVER (PARTITION BY id ORDER BY abs(phi) DESC, feature) = 1)
SELECT row_id, area_id, row_number() OVER (PARTITION BY area_id ORDER BY abs(wage - score) DESC, row_id) AS error_rank,
    wage, score AS prediction, feature AS top_feature, phi AS top_phi
FROM subject JOIN tops USING (id)
WHERE {has_wage}
QUALIFY error_rank <= 5
