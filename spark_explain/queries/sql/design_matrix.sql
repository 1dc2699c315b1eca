WITH codes AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY text) - 1 AS code
    FROM (
        SELECT DISTINCT feature, text
        FROM wage_survey UNPIVOT (text FOR feature IN (south, sex, union_status, race, occupation, sector, marr))
        WHERE {split_0} = 'train'
    )
),
cells AS (
    FROM (SELECT DISTINCT delivery_id, south, sex, union_status, race, occupation, sector, marr,
        education::VARCHAR AS education, experience::VARCHAR AS experience, age::VARCHAR AS age FROM wage_feed)
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (delivery_id))))
)
SELECT delivery_id,
    list_position(['south', 'sex', 'union_status', 'race', 'occupation', 'sector', 'marr', 'education', 'experience', 'age'], feature)::BIGINT - 1 AS feature_no,
    feature,
    CASE WHEN feature_no < 7 THEN coalesce(code, -1) WHEN isfinite(text::DOUBLE) THEN text::DOUBLE END AS feature_value
FROM cells LEFT JOIN codes USING (feature, text)
