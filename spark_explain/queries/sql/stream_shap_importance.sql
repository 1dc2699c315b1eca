WITH RECURSIVE {boosted_deliveries},
{path_dependent}
SELECT date_trunc('week', surveyed_at)::DATE AS week_start, feature, count(*) AS n_deliveries,
    avg(phi) AS mean_phi, avg(abs(phi)) AS mean_abs_phi
FROM subject JOIN explained USING (id)
WHERE surveyed_at IS NOT NULL
GROUP BY ALL
