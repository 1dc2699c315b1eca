SELECT * EXCLUDE (age)
FROM (SELECT row_id, CASE WHEN isfinite(wage) THEN wage END AS wage, {clean_wage_features} FROM wage_survey)
