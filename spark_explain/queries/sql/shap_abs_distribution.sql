WITH RECURSIVE {interventional_wages},
sizes AS (SELECT feature, abs(phi) AS size FROM explained),
boxes AS (
    SELECT feature, quantile_cont(size, 0.25) AS q1, quantile_cont(size, 0.5) AS median, quantile_cont(size, 0.75) AS q3
    FROM sizes GROUP BY feature
)
SELECT feature, avg(size) AS mean_abs_phi, q1, median, q3, min(size) FILTER (inside) AS whisker_low,
    max(size) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers,
    row_number() OVER (ORDER BY avg(size), feature) AS feature_rank
FROM (SELECT *, size BETWEEN q1 - 100 * (q3 - q1) AND q3 + 100 * (q3 - q1) AS inside FROM sizes JOIN boxes USING (feature))
GROUP BY feature, q1, median, q3
