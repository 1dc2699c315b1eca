WITH {complete_answers},
answers AS (FROM complete WHERE split = 'train'),
{wage_levels}
SELECT name || '_' || levels.level AS feature, stddev_samp((cells.level = levels.level)::DOUBLE) AS std
FROM cells JOIN levels USING (name) WHERE kept GROUP BY ALL
UNION ALL
SELECT name, stddev_samp(x) FROM answers UNPIVOT (x FOR name IN (education, experience, age)) GROUP BY name
