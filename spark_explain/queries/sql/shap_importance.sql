WITH RECURSIVE {interventional_wages}
SELECT feature, count(*) AS n_rows, avg(abs(phi)) AS mean_abs_phi,
    row_number() OVER (ORDER BY avg(abs(phi)) DESC, feature) AS feature_rank
FROM explained
GROUP BY feature
