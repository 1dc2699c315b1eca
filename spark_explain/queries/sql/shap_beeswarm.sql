WITH RECURSIVE {interventional_wages},
features AS (
    SELECT feature, quantile_cont(feature_value, 0.05) AS low, quantile_cont(feature_value, 0.95) AS high,
        row_number() OVER (ORDER BY avg(abs(phi)) DESC, feature) AS feature_rank
    FROM explained GROUP BY feature
)
SELECT id AS row_id, feature, phi,
    CASE WHEN low < high THEN least(greatest((feature_value - low) / (high - low), 0), 1) END AS scaled_value, feature_rank
FROM explained JOIN features USING (feature)
