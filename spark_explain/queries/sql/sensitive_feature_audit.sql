WITH RECURSIVE {interventional_wages}
SELECT feature, coalesce(CASE WHEN feature = 'sex' THEN sex ELSE race END, 'nan') AS level_name, count(*) AS n_rows,
    avg(score) AS mean_prediction, avg(phi) AS mean_phi, avg(abs(phi)) AS mean_abs_phi,
    avg(abs(score - wage)) FILTER ({has_wage}) AS mae
FROM explained JOIN subject USING (id)
WHERE feature IN ('sex', 'race')
GROUP BY ALL
