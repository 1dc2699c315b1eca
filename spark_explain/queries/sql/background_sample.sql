SELECT row_id, row_number() OVER (ORDER BY md5('background:' || row_id)) AS sample_no, {clean_wage_features}
FROM wage_survey
QUALIFY sample_no <= 100
