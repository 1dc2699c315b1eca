WITH {complete_answers},
cells AS (
    SELECT row_id, name, value
    FROM (FROM complete WHERE split = 'train') UNPIVOT (value FOR name IN (wage, education, experience, age))
)
SELECT x.name AS x_name, y.name AS y_name, count(*) AS n_rows,
    CASE WHEN min(x.value) < max(x.value) THEN regr_slope(y.value, x.value) END AS slope,
    CASE WHEN min(x.value) < max(x.value) THEN regr_intercept(y.value, x.value) END AS intercept,
    CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value) THEN corr(x.value, y.value) END AS correlation
FROM cells x JOIN cells y ON x.row_id = y.row_id AND x.name != y.name
GROUP BY x.name, y.name
