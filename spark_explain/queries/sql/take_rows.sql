SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_no, row_id, {clean_wage_features},
    CASE WHEN isfinite(wage) THEN wage END AS wage
FROM wage_survey
QUALIFY row_no < 5
