WITH {complete_answers},
answers AS (FROM complete),
{wage_levels},
numbers AS (FROM answers UNPIVOT (x FOR name IN (education, experience, age))),
learned AS (
    SELECT name, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS scale
    FROM numbers WHERE split = 'train' GROUP BY name
),
design AS (
    SELECT row_id, split, place, levels.level, (cells.level = levels.level)::DOUBLE AS value
    FROM cells JOIN levels USING (name, place) WHERE kept
    UNION ALL
    SELECT row_id, split, 7 + list_position(['education', 'experience', 'age'], name), '', (x - mean) / scale
    FROM numbers JOIN learned USING (name)
)
SELECT row_id, split, list(value ORDER BY place, level) AS features FROM design GROUP BY ALL
