WITH cells AS (
    SELECT 'wage_survey' AS dataset, * FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM wage_survey) UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'census_income', * FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM census_income) UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'passengers', * FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM passengers) UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'flowers', * FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM flowers) UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(*)))
)
SELECT dataset, field_name, count(*) AS n_rows, count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct,
    count(*) FILTER (field_kind = 'category' AND NOT list_contains(levels, value)) AS n_undeclared
FROM (
    SELECT *, CASE WHEN field_kind != 'number' THEN text WHEN isfinite(text::DOUBLE) THEN (text::DOUBLE + 0)::VARCHAR END AS value
    FROM cells JOIN dataset_fields USING (dataset, field_name)
    WHERE field_role IN ('feature', 'target')
)
GROUP BY ALL
