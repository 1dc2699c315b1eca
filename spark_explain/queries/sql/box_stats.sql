WITH wages AS (
    SELECT area_id, wage, quantile_cont(wage, 0.25) OVER area AS q1, quantile_cont(wage, 0.5) OVER area AS median,
        quantile_cont(wage, 0.75) OVER area AS q3
    FROM wage_survey
    WHERE {has_wage}
    WINDOW area AS (PARTITION BY area_id)
)
SELECT area_id, count(*) AS n_rows, least(min(wage) FILTER (inside), q1) AS whisker_low, q1, median, q3,
    greatest(max(wage) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, wage BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside FROM wages)
GROUP BY area_id, q1, median, q3
