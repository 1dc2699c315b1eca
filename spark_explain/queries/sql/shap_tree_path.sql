WITH RECURSIVE {boosted_respondents},
{path_dependent}
SELECT id AS row_id, feature, feature_value, phi, base_value FROM explained
