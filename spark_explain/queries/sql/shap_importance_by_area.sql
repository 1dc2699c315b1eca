WITH RECURSIVE {boosted_respondents},
{path_dependent}
SELECT area_id, feature, count(*) AS n_rows, avg(phi) AS mean_phi, avg(abs(phi)) AS mean_abs_phi,
    row_number() OVER (PARTITION BY area_id ORDER BY avg(abs(phi)) DESC, feature) AS feature_rank
FROM explained JOIN subject USING (id)
GROUP BY area_id, feature
