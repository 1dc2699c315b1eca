WITH people AS (SELECT DISTINCT row_id, {split_42} AS split, pclass, sex, embarked, ticket FROM passengers),
cells AS (
    FROM (SELECT * REPLACE (printf('%020d', pclass + 2147483648) AS pclass) FROM people)
    UNPIVOT INCLUDE NULLS (level FOR name IN (pclass, sex, embarked, ticket))
),
codes AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY level) - 1 AS code
    FROM (SELECT DISTINCT name, level FROM cells WHERE split = 'train' AND level IS NOT NULL)
)
SELECT row_id, split,
    coalesce(max(code) FILTER (name = 'pclass'), -1) AS pclass_code, coalesce(max(code) FILTER (name = 'sex'), -1) AS sex_code,
    coalesce(max(code) FILTER (name = 'embarked'), -1) AS embarked_code, coalesce(max(code) FILTER (name = 'ticket'), -1) AS ticket_code
FROM cells LEFT JOIN codes USING (name, level)
GROUP BY ALL
