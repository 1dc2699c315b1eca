WITH RECURSIVE {boosted_respondents},
background AS (SELECT id FROM subject),
{leaf_patterns},
{by_background},
{tree_shapley}
SELECT id AS row_id, feature, phi, base_value FROM explained
