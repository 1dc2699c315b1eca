WITH cells AS (
    SELECT row_id, {split_42} AS split, name, CASE WHEN isfinite(x) THEN x END AS x
    FROM census_income UNPIVOT INCLUDE NULLS (x FOR name IN (age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week))
),
learned AS (
    SELECT name, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS scale
    FROM cells WHERE split = 'train' GROUP BY name
)
FROM (SELECT row_id, split, name, (x - mean) / scale AS z FROM cells LEFT JOIN learned USING (name))
PIVOT (max(z) FOR name IN (age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week))
